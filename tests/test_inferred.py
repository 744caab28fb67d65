"""Check inferred-schema statistics against a Python reference. Edge-case files are synthetic and intentionally malformed."""

import csv
import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from smeltwork.plans.tabular import layers, queries
from smeltwork.plans.tabular.inferred import (
    NON_FEATURE_COLUMNS,
    REQUIRED_COLUMNS,
    refine_inferred,
)
from tests import samples
from tests.compare import rows


def number(text):
    return (
        float(text)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        else math.nan
    )


def records_by_layout(files):
    groups = {}
    for path, text in files.items():
        header, *lines = csv.reader(re.split("\r?\n", text.removeprefix("\ufeff")))
        match = re.search(r"(?:^|/)dataset([0-9]{1,9})\.csv\Z", path)
        if (
            match
            and set(REQUIRED_COLUMNS) <= set(header)
            and len({name.lower() for name in header} - {""}) == len(header)
        ):
            records = groups.setdefault((int(match[1]), tuple(sorted(header))), [])
            records += [dict(zip(header, line)) for line in lines if line]
    return groups


def expected_statistics(files):
    for (t, columns), records in records_by_layout(files).items():
        feature_columns = [name for name in columns if name not in NON_FEATURE_COLUMNS]
        complete = [
            record
            for record in records
            if all(record.get(name, "") not in ("", "NaN") for name in columns)
        ]
        gold = [
            [1, *(r["Edu"] == level for level in ("MSc", "Ba", "PhD")), r["Sex"] == "M"]
            + [number(r[name]) for name in [*feature_columns, "Y"]]
            for r in complete
            if 10 <= number(r["Height"]) <= 90
        ]
        train = np.array([row for row in gold if not np.isnan(row).any()])
        n_features = len(feature_columns) + 4
        mse = variance = None
        if len(train):
            design = train[:, :-1] / np.abs(train[:, :-1]).max(axis=0).clip(min=1)
            mse = round(
                np.mean(
                    (
                        design @ np.linalg.lstsq(design, train[:, -1], 1e-10)[0]
                        - train[:, -1]
                    )
                    ** 2
                ),
                4,
            )
            variance = (
                mse * len(gold) / (len(gold) - n_features)
                if len(gold) > n_features
                else None
            )
        yield t, ",".join(columns), n_features, len(records), len(gold), len(
            train
        ), mse, variance


def assert_expected_statistics(actual, files):
    assert rows(actual) == [
        pytest.approx(row, abs=6e-5) for row in sorted(expected_statistics(files))
    ]


def test_dataset_file_statistics_match_reference(spark, data_dir):
    table = pq.read_table(f"{data_dir}/dataset_files.parquet").to_pydict()
    files = dict(zip(table["file_path"], table["csv_text"]))
    assert_expected_statistics(
        queries.csv_inferred_columns_to_stats(spark, data_dir), files
    )


def test_edge_case_headers_and_values_match_reference(
    spark, store, tmp_path, either_plan
):
    def make_rows(extra_fields):
        return "".join(
            f"\n{20 + n},Ba,{'MF'[n % 2]},soon,{n * n},{extra_fields(n)}"
            for n in range(30)
        )

    files = {
        "dataset1.csv": "Height,Edu,Sex,date,Y,t,layout,a.b`c,month"
        + make_rows(lambda n: f"{n % 3},{n % 5},{n % 7},1"),
        "a/dataset1.csv": "Height,Edu,Sex,date,Y,T,Month"
        + make_rows(lambda n: f"{['', 'NaN', 'much', n, n][n % 5]},May"),
        "dataset2.csv": "Height,Edu,Sex,date,Y,Note"
        + make_rows(lambda n: "text")
        + "\ntall,Ba,M,soon,1,x\n30,NaN,M,x,1,x",
        "dataset3.csv": "Y,date,Sex,Edu,Height",
        "dataset4.csv": "Height,Edu,Sex,date,Y,y" + make_rows(str),
        "dataset5.csv": "Height,Edu,Sex,date,Y," + make_rows(str),
        "dataset6.csv": "Height,Edu,Sex,Y" + make_rows(str),
    }
    assert_expected_statistics(
        refine_inferred(store, samples.make_landing(spark, tmp_path, files)), files
    )
    assert rows(store.read(layers.INTAKE).filter("NOT accepted"), "t") == [
        (4,),
        (5,),
        (6,),
    ]
    assert {("note", "string"), ("y", "double")} <= set(
        store.read(layers.SILVER).dtypes
    )
