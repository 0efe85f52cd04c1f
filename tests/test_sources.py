"""Versioned table writes, prior-table reads and the CSV line reader."""

import csv
import io
import os

import pytest
from hypothesis import strategies as st
from pyspark.sql import types as T
from starforge.config import BRONZE_SCHEMA
from starforge.plans.warehouse import load_csv_folder
from starforge.sources.tables import (
    EmptyInputError, TableUnreadableError, read_if_exists, read_table, require_rows, write_table,
)


def test_swap_reads_and_writes_same_path(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.range(5).withColumnRenamed("id", "x"), path)
    old = read_table(spark, path)
    write_table(old.selectExpr("x * 10 AS x"), path)
    assert sorted(r.x for r in read_table(spark, path).collect()) == [0, 10, 20, 30, 40]


def test_failed_write_keeps_previous_version(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.range(3), path)

    def refuse(_staged):
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError):
        write_table(spark.range(10), path, check=refuse)
    assert read_table(spark, path).count() == 3
    with pytest.raises(Exception):
        write_table(spark.range(10).selectExpr("CAST(1 / (id - 5) AS INT) + assert_true(id < 5) AS x"), path)
    assert read_table(spark, path).count() == 3


def test_read_if_exists(spark, scratch):
    assert read_if_exists(spark, f"{scratch}/missing") is None
    empty = f"{scratch}/empty"
    os.makedirs(empty)
    with pytest.raises(TableUnreadableError):
        read_if_exists(spark, empty)
    corrupt = f"{scratch}/corrupt"
    os.makedirs(corrupt)
    with open(f"{corrupt}/part-0.parquet", "wb") as f:
        f.write(b"this is not parquet")  # deliberately corrupted file, made up for the test
    with pytest.raises(TableUnreadableError):
        read_if_exists(spark, corrupt)
    write_table(spark.range(2), f"{scratch}/ok")
    assert read_if_exists(spark, f"{scratch}/ok").count() == 2


def test_require_rows(spark):
    with pytest.raises(EmptyInputError):
        require_rows(spark.range(0))
    assert require_rows(spark.range(1)).count() == 1


# Lines made up for the test: quoting, blank and short lines, an open quote, column order.
ODD_FILES = {
    "a.csv": [
        "ID,Name,Sex,Age,Height,Weight,Team,NOC,Year,Season,City,Sport,Event,Medal",
        '1,"Smith, Jr.",M,NA,180,,Team A,AAA,2000,Summer,X,Sport,"Sport Men\'s 1,500 metres",Gold',
        "",
        '2,"Ann ""Quick"" Lee",F,24.5,170,60,Team B,bbb ,2004,Winter,Y,Ski,Ski Relay,NA',
        "3,Short,M,20",
        '4,"Open quote, still open,M,20,170,60,T,CCC,2008,Summer,Z,S,E,',
        "x5,Bad Id,M,20,170,60,T,DDD,20x8,Summer,Z,S,E,Gold",
    ],
    "b.csv": [
        "ID,Name,Sex,Age,Height,Weight,Team,NOC,Medal,Year,Season,City,Sport,Event",
        "6,Six,F,30,160,55,T,EEE,Silver,2012,Summer,W,S2,E2",
        "7,Seven,F,30,160,55,T,EEE,Silver,2012,Summer,W,S2,E2,extra",
    ],
    "c.csv": ["ID,Name,Sex,Age,Height,Weight,Team,NOC,Year,Season,City,Sport,Event,Medal", "   "],
}


def brute_force_rows(files):
    """Expected rows from Python's csv module, one record per line."""
    out = []
    for lines in files.values():
        header = next(csv.reader([lines[0]]))
        for line in lines[1:]:
            if not line.strip():
                continue
            fields = next(csv.reader([line]))
            rec = {}
            for name in BRONZE_SCHEMA.split(", "):
                col, typ = name.split(" ")
                v = fields[header.index(col)] if header.index(col) < len(fields) else None
                v = None if v == "" else v
                if typ in ("bigint", "int") and v is not None:
                    v = int(v) if v.strip().lstrip("+-").isdigit() else None
                rec[col] = v
            out.append(tuple(rec.values()))
    return sorted(out, key=repr)


def test_csv_folder_load_accounts_for_every_file(spark, scratch):
    """Files made up for the test: other column order, a repeated and a missing column, blanks, no data."""
    names = BRONZE_SCHEMA.replace(",", "").split()[::2]
    row = dict(zip(names, ["7", "Ada", "F", "20", "170", "60", "N", "NOR", "2000", "Summer", "Alpha", "Swim", "100m", "Gold"]))
    other = ["note", *reversed(names)]
    files = {
        "plain.csv": [names, list(row.values()), [], ["8", "Bo"]],
        "other.csv": [other, ["x", *({**row, "Year": "1996", "Medal": "NA"}[c] for c in reversed(names))], ["  "]],
        "twice.csv": [[*names, "Medal"], list(row.values())],
        "missing.csv": [names[:-1], list(row.values())[:-1]],
        "header.csv": [names],
    }
    folder, bronze = f"{scratch}/in", f"{scratch}/bronze"
    os.makedirs(folder)
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w") as f:
            f.writelines(",".join(line) + "\n" for line in lines)
    open(f"{folder}/empty.csv", "w").close()
    report = {r[0]: tuple(r)[1:] for r in load_csv_folder(spark, folder, bronze).collect()}
    assert report == {
        "plain.csv": ("loaded", 4, 1, 2, 1, 2000, 2000), "other.csv": ("loaded", 3, 1, 1, 0, 1996, 1996),
        "twice.csv": ("no_header", 2, 0, 0, 0, None, None), "missing.csv": ("no_header", 2, 0, 0, 0, None, None),
        "header.csv": ("no_data", 1, 0, 0, 0, None, None),
    }
    assert {(r.ID, r.Name, r.Year, r.Medal) for r in read_table(spark, bronze).collect()} == {
        (7, "Ada", 2000, "Gold"), (8, "Bo", None, None), (7, "Ada", 1996, "NA")}
    with pytest.raises(EmptyInputError):
        load_csv_folder(spark, f"{folder}/header.csv", bronze)
    assert read_table(spark, bronze).count() == 3


field_text = st.text(alphabet=st.sampled_from(list('ab ,"\'xé;NA0')), max_size=12)


def csv_line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()
