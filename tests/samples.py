"""Small test inputs covering the edge cases the table schemas allow. All people, files and texts are synthetic."""

import math
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltwork.plans.tabular.records import (
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    UNKNOWN_PERSON_ID,
)
from smeltwork.sources.landing import Landing
from smeltwork.sources.tables import SCHEMAS

NOON = datetime(2023, 1, 1, 12, tzinfo=UTC)
HEADER = "Age,Height,Weight,TotalMoney,Edu,Sex,Avgbpm,Person_ID,date,Y"
CSV_COLUMNS = (
    "age",
    "height",
    "weight",
    "total_money",
    "edu",
    "sex",
    "avgbpm",
    "person_id",
    "rec_date",
    "y",
)


def table(name, records):
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_dataframe(spark, name, records):
    return spark.createDataFrame(table(name, records))


def write_tables(data_dir, **records_by_table):
    """Write every table to `data_dir` as Parquet and return the path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, records_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_landing(spark, landing_dir, files):
    """Create a landing directory from a mapping of relative paths to text or bytes."""
    for path, content in files.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return Landing(spark, str(landing_dir))


def make_measurement(record_id, t=1, **overrides):
    """Build a valid record that reaches the gold layer unless `overrides` invalidate it."""
    rng = np.random.default_rng(abs(record_id))
    arrived_at = NOON + timedelta(days=30 * (t - 1) + int(rng.integers(30)))
    record = {
        "record_id": record_id,
        "t": t,
        "age": float(rng.integers(18, 70)),
        "height": float(rng.integers(50, 91)),
        "weight": float(rng.integers(40, 130)),
        "total_money": round(rng.uniform(0, 100_000), 2),
        "edu": str(rng.choice(["MSc", "Ba", "PhD"])),
        "sex": str(rng.choice(["M", "F"])),
        "avgbpm": float(rng.integers(50, 110)),
        "person_id": f"{abs(record_id):08x}-aaaa-4bbb-8ccc-dddddddddddd",
        "rec_date": arrived_at.date().isoformat(),
        "arrived_at": arrived_at,
    }
    signal = (
        0.15 * record["age"]
        - 0.3 * record["height"]
        + 0.0005 * record["total_money"]
        + 3 * (record["sex"] == "M")
    )
    return record | {"y": round(signal + rng.normal(0, math.sqrt(t)), 6)} | overrides


def csv_text(record_ids, header=HEADER, line_ending="\n"):
    """Build CSV text with one valid row per record ID, in the header's column order."""
    columns = [
        dict(zip(HEADER.split(","), CSV_COLUMNS))[name] for name in header.split(",")
    ]
    lines = [
        ",".join(str(make_measurement(i)[column]) for column in columns)
        for i in record_ids
    ]
    return line_ending.join([header, *lines, ""])


def make_pdf_bytes(*pages):
    """Build a minimal uncompressed PDF from the given page texts."""

    def render_line(line):
        escaped = line.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
        return (
            "("
            + "".join(c if " " <= c <= "~" else f"\\{ord(c):03o}" for c in escaped)
            + ") Tj T*\n"
        )

    streams = [
        "BT\n" + "".join(map(render_line, page.split("\n") if page else [])) + "ET"
        for page in pages
    ]
    objects = [
        f"{i} 0 obj\n<< /Length {len(s)} >>\nstream\n{s}\nendstream\nendobj\n"
        for i, s in enumerate(streams, 1)
    ]
    return ("%PDF-1.4\n" + "".join(objects) + "%%EOF\n").encode("ascii")


def prose(n_words, seed=0):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{word_id}" for word_id in rng.zipf(1.4, n_words) % 500)


def vector(seed, topic=0):
    """Generate a 384-dimensional embedding near the centroid of `topic`."""
    noise = np.random.default_rng([1, seed]).normal(size=384)
    return (np.random.default_rng([2, topic]).normal(size=384) + 0.6 * noise).tolist()


def make_chunk_vector(filename, page_number, chunk_index, embedding, word_count=150):
    start_word = 120 * chunk_index
    return {
        "chunk_id": f"{filename}_{page_number}_{chunk_index}",
        "filename": filename,
        "page_number": page_number,
        "chunk_index": chunk_index,
        "word_count": word_count,
        "start_word": start_word,
        "end_word": start_word + word_count - 1,
        "embedding": embedding,
    }


def make_page(filename, page_number, raw_text, total_pages=20):
    return {
        "filename": filename,
        "page_number": page_number,
        "total_pages": total_pages,
        "raw_text": raw_text,
    }


def make_revision(revision_id, offset_minutes, *page_fields):
    return make_page(*page_fields) | {
        "revision_id": revision_id,
        "revised_at": NOON + timedelta(minutes=offset_minutes),
    }


def make_upload(upload_id, offset_minutes, file_path, text):
    uploaded_at = NOON + timedelta(minutes=offset_minutes)
    return {
        "upload_id": upload_id,
        "file_path": file_path,
        "uploaded_at": uploaded_at,
        "csv_text": text,
    }


INVALID_VECTORS = [
    None,
    [],
    [0.0] * 384,
    [1.0] * 383,
    [1.0] * 385,
    [math.nan] + [1.0] * 383,
    [None] + [1.0] * 383,
]

INVALID_FIELDS = [
    *({name: value} for name in NUMERIC_COLUMNS for value in (None, math.nan)),
    *({name: value} for name in TEXT_COLUMNS for value in (None, "")),
    *(
        {"height": height}
        for height in (9.0, 10.0, 90.0, 90.5, 0.0, 209.0, 219.0, 220.0)
    ),
    *({"edu": edu} for edu in ("msc", "Ba ", 'a, "quoted"\\ one', "inż.", " ")),
    *(
        {"rec_date": text}
        for text in (
            "2024-02-29",
            "2023-02-29",
            "2023-1-5",
            " 2023-01-05",
            "2023-01-05\n",
            "2023",
        )
    ),
    *(
        {"person_id": text}
        for text in (
            UNKNOWN_PERSON_ID,
            UNKNOWN_PERSON_ID,
            "ABCDEF01-AAAA-4BBB-8CCC-DDDDDDDDDDDD",
            "x",
        )
    ),
    {"sex": "m"},
    {"age": -1.0, "avgbpm": 255.0},
    {"total_money": 100_000.0},
    {"total_money": 1 / 3},
    {"rec_date": "2023-01-05", "arrived_at": datetime(2023, 1, 12, 23, 59, tzinfo=UTC)},
    {"rec_date": "2023-01-05", "arrived_at": datetime(2023, 1, 13, 0, 0, tzinfo=UTC)},
]


def edge_case_records():
    return [
        *(make_measurement(i, 1) for i in range(-20, 60)),
        *(
            make_measurement(100 + i, 1, **overrides)
            for i, overrides in enumerate(INVALID_FIELDS)
        ),
        # A redelivered record, a correction with the same timestamp, and a later correction that fails cleaning.
        make_measurement(30)
        | {"record_id": 200, "arrived_at": NOON + timedelta(days=90)},
        make_measurement(31) | {"record_id": 201, "weight": 41.0},
        make_measurement(32)
        | {"record_id": 202, "height": 180.0, "arrived_at": NOON + timedelta(days=90)},
        # Degenerate datasets: constant features, fewer rows than features, one row, no gold rows, a constant target.
        *(
            make_measurement(i, 2, sex="F", edu="Ba", weight=70.1)
            for i in range(300, 340)
        ),
        *(make_measurement(i, 3) for i in range(400, 405)),
        make_measurement(500, 5),
        *(make_measurement(i, 6, height=1.75) for i in range(600, 630)),
        *(make_measurement(i, 10, y=0.1) for i in range(700, 735)),
        *(make_measurement(i, 14, y=None) for i in range(800, 803)),
        *(make_measurement(i, 11) for i in range(1000, 1400)),
    ]


def edge_case_dataset_files():
    reordered_header = "Y,date,Person_ID,Avgbpm,Sex,Edu,TotalMoney,Weight,Height,Age"
    malformed_lines = [
        "",
        " ",
        HEADER,
        "30,60",
        "30,60,70,1,MSc,M,80,p,2023-01-01,5,surplus",
        '3e1,+60.,.5,-1E-2,"a, ""b""", M,NaN,"",soon,5',
        '64kg, 60,7d,"71,5",Ba,F,Infinity,p,2023-01-01,nan',
        ",,,,,,,,,",
    ]
    contents = {
        "north/dataset1.csv": csv_text(range(40)),
        "north/dataset01.csv": csv_text(range(40, 45), reordered_header, "\r\n"),
        "north/dataset2.csv": "\N{ZERO WIDTH NO-BREAK SPACE}"
        + csv_text(range(50, 80))
        + "\n".join(malformed_lines),
        "north/dataset3.csv": HEADER,
        "north/dataset4.csv": "",
        "north/dataset5.csv": csv_text(range(3)).replace(",", ";"),
        "north/dataset6.csv": csv_text(range(30)).replace(",Y", ",Y,Note"),
        "north/dataset7.csv": "\n" + csv_text(range(3)),
        "north/dataset8.csv": "a,b,c,d,e,f\n1,2147483648,9223372036854775808,2024-02-29,2023-02-29\n-07,1,70.0,,1,,9",
        "north/Dataset1.csv": csv_text(range(3)),
        "north/dataset1.csv.bak": csv_text(range(3)),
        "north/dataset1234567890.csv": csv_text(range(3)),
        "south/dataset1.csv": csv_text(range(40)).replace(
            HEADER, '"' + HEADER.replace(",", '","') + '"'
        ),
        "_a b+c%20/k=v/ż:[1]/../dataset9.csv": csv_text(range(90, 1200)),
        "dataset10.csv": csv_text(range(4)).rstrip(),
    }
    return [
        {"file_path": path, "modified_at": NOON, "csv_text": text}
        for path, text in contents.items()
    ]


def edge_case_uploads():
    return [
        make_upload(1, 5, "north/dataset1.csv", csv_text(range(200, 230))),
        make_upload(1, 5, "north/dataset1.csv", csv_text(range(200, 230))),
        make_upload(2, 1, "north/dataset1.csv", None),
        make_upload(3, 1, "dataset10.csv", csv_text(range(9))),
        make_upload(4, 1, "dataset10.csv", None),
        make_upload(5, 1, "east/dataset11.csv", csv_text(range(20))),
        make_upload(6, 1, "north/dataset2.csv", HEADER + "\n"),
        make_upload(7, 1, "north/dataset3.csv", "no header"),
        make_upload(8, 1, "nowhere/dataset12.csv", None),
        make_upload(9, 1, "north/notes.txt", "hello"),
    ]


def edge_case_pdf_files():
    first_page = "Contents\nReferences\n" + prose(200)
    bibliography_page = prose(40, 1) + "\n bibliography \n[1] X"
    paper = make_pdf_bytes(first_page, "", " \t", bibliography_page, "[2] Y")
    contents = {
        "paper.pdf": paper,
        "_copy of paper (1)+é.pdf": paper,
        "tricky.pdf": make_pdf_bytes(
            "a (b) \\ c\\374 dr\xfcm\xa0x\nendstream\nstream\n) Tj T*\n\n/Filter"
        ),
        "blank.pdf": make_pdf_bytes("", " "),
        "pageless.pdf": make_pdf_bytes(),
        "cut.pdf": paper[:-20],
        "empty.pdf": b"",
        "binary.pdf": b"\x89\xff\x00",
        "upper.PDF": paper,
        "paper.pdf.bak": paper,
        "old/paper.pdf": paper,
    }
    return [
        {"filename": name, "modified_at": NOON, "file_bytes": data}
        for name, data in contents.items()
    ]


def edge_case_pages():
    unicode_text = "a\xa0b\N{EM SPACE}c\x1fd\x85e\r\nf\N{ZERO WIDTH SPACE}g \N{GRINNING FACE} ŻÓŁW ﬁn \N{IDEOGRAPHIC SPACE}"
    word_counts = (1, 30, 31, 120, 149, 150, 151, 270, 271, 391)
    return [
        *(
            make_page("lengths.pdf", page_number, prose(n, page_number))
            for page_number, n in enumerate(word_counts, 1)
        ),
        *(
            make_page("copy.pdf", page_number, prose(n, page_number))
            for page_number, n in enumerate(word_counts, 1)
        ),
        *(make_page("slivers.pdf", 2 * i + 1, prose(i % 4, i)) for i in range(300)),
        make_page("blank.pdf", 1, None),
        make_page("blank.pdf", 2, ""),
        make_page("blank.pdf", 3, " \N{LINE SEPARATOR}\x1c\n"),
        make_page("spaces.pdf", 1, unicode_text),
        make_page("spaces.pdf", 2, "... !!! ---"),
        make_page("cited.pdf", 1, "Contents\nReferences\nIndex"),
        make_page(
            "cited.pdf", 2, "Body\nBibliography\nmore\r\n\xa0REFERENCES \r\n[1] X"
        ),
        make_page(
            "cited.pdf", 3, "7 References\nx\rReferences\ny\N{LINE SEPARATOR}References"
        ),
        make_page("only.pdf", 1, "references"),
        make_page("only.pdf", 2, "[1] X"),
    ]


def edge_case_revisions():
    return [
        make_revision(1, 5, "lengths.pdf", 10, prose(391, 10)[:-60]),
        make_revision(1, 5, "lengths.pdf", 10, prose(391, 10)[:-60]),
        make_revision(2, 1, "lengths.pdf", 10, "an older revision"),
        make_revision(3, 1, "lengths.pdf", 6, prose(150, 6) + " more"),
        make_revision(4, 1, "lengths.pdf", 2, prose(30, 2).replace(" ", "\n ")),
        make_revision(5, 1, "spaces.pdf", 1, "loses the tie"),
        make_revision(6, 1, "spaces.pdf", 1, None),
        make_revision(7, 1, "spaces.pdf", 2, " "),
        make_revision(8, 1, "new.pdf", 1, prose(160, 99)),
    ]


def edge_case_chunk_vectors():
    return [
        *(
            make_chunk_vector(
                "long.pdf", 1 + i // 6, i % 6, vector(i, i % 3), 150 if i % 6 < 5 else 1
            )
            for i in range(150)
        ),
        *(
            make_chunk_vector(
                f"short{i // 3}.pdf", 1, i % 3, vector(200 + i, i // 3 % 7), 120
            )
            for i in range(90)
        ),
        *(
            make_chunk_vector(name, 1, i, vector(0))
            for name in ("Z.pdf", "a.pdf", "ż.pdf")
            for i in range(12)
        ),
        *(
            make_chunk_vector("long.pdf", 1, 6 + i, invalid_vector)
            for i, invalid_vector in enumerate(INVALID_VECTORS)
        ),
        make_chunk_vector("broken.pdf", 1, 0, None),
        make_chunk_vector("huge.pdf", 1, 0, vector(903, 3), 1001),
        make_chunk_vector("cancels.pdf", 1, 0, vector(5)),
        make_chunk_vector("cancels.pdf", 1, 1, [-x for x in vector(5)]),
    ]


def edge_case_questions():
    texts = [
        None,
        "",
        "  ",
        "W1 w2?",
        "w1 w1 w3",
        "w1 w1 w3",
        "żółw",
        "unheard",
        "!!!",
        prose(300, 7),
        "w7",
        "b, c",
    ]
    vectors = [
        vector(0),
        vector(901, 1),
        vector(901, 1),
        vector(903, 3),
        [-x for x in vector(0)],
        *INVALID_VECTORS,
    ]
    pairs = enumerate(zip(texts, vectors, strict=True))
    return [
        {"question_id": i, "question_text": text, "embedding": embedding}
        for i, (text, embedding) in pairs
    ]


def edge_case_document_questions():
    questions = [
        *(("long.pdf", vector(500 + i, i % 3)) for i in range(60)),
        *((f"short{i}.pdf", vector(600 + i, i % 7)) for i in range(20)),
        *(
            (name, vector(0))
            for name in ("a.pdf", "A.pdf", "broken.pdf", "unknown.pdf", None)
        ),
        *(("long.pdf", invalid_vector) for invalid_vector in INVALID_VECTORS),
    ]
    records = [
        {"ask_id": i, "filename": name, "asked_at": NOON, "embedding": v}
        for i, (name, v) in enumerate(questions)
    ]
    return records + records[:3]


def edge_case_labels():
    rng = np.random.default_rng(3)
    chunk_ids = [chunk["chunk_id"] for chunk in edge_case_chunk_vectors()] + [
        "unknown.pdf_1_0"
    ]
    pairs = [(0, chunk_id) for chunk_id in chunk_ids] + [
        (i % 13, rng.choice(chunk_ids[:40])) for i in range(500)
    ]
    labels = [
        False if question_id == 4 else rng.choice([True, False, False, None])
        for question_id, _ in pairs
    ]
    return [
        {
            "label_id": i,
            "question_id": question_id,
            "chunk_id": str(chunk_id),
            "relevant": label,
        }
        for i, ((question_id, chunk_id), label) in enumerate(zip(pairs, labels))
    ]


def write_edge_case_tables(data_dir):
    return write_tables(
        data_dir,
        person_records=edge_case_records(),
        dataset_files=edge_case_dataset_files(),
        dataset_uploads=edge_case_uploads(),
        pdf_files=edge_case_pdf_files(),
        pdf_pages=edge_case_pages(),
        page_revisions=edge_case_revisions(),
        chunk_vectors=edge_case_chunk_vectors(),
        questions=edge_case_questions(),
        document_questions=edge_case_document_questions(),
        relevance_labels=edge_case_labels(),
    )
