"""Small synthetic test corpora and pure Python reference implementations of the operators."""

import random
import re
import string
from collections import Counter
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key",
    "row",
    "score",
    "spans",
    "words",
    "matches",
    "found",
    "label",
    "kept",
    "shard",
    "a.b",
)


def prose(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def documents(spark, texts, n_partitions=3):
    """Create a DataFrame from (doc_id, text) pairs, or from plain texts with IDs assigned from 0."""
    records = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(records, "doc_id long, text string").coalesce(
        n_partitions
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS if name not in df.columns),
    )


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def get_shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def least_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(components[node]) for node in nodes}


def near_duplicate_groups(texts, width):
    sets = [get_shingles(text, width) for text in texts]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 180 * len(sets[a] & sets[b]) >= 80 * (len(sets[a]) + len(sets[b]))
    ]
    roots = least_reachable(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in enumerate(sets)
    ]


def repeated_spans(texts, length):
    """Yield each text's maximal repeated spans and the bytes outside those spans."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        yield [run.span() for run in re.finditer(b"\1+", mask)], bytes(
            b for b, masked in zip(data, mask) if not masked
        )
