"""Small hand-built inputs.  All names, codes, cities and events are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# A dirty delivery: an exact duplicate, a null ID, a lower-case code, 'NA' and empty
# values, a fraction, an athlete at two ages, an event name shared by two sports and an
# edition held in two cities.
DIRTY_CSV = [
    "ID,Name,Sex,Age,Height,Weight,Team,NOC,Year,Season,City,Sport,Event,Medal",
    "1,Ada,F,20,170,60,Northland,nor,2000,Summer,Alpha,Swimming,100m,Gold",
    "1,Ada,F,20,170,60,Northland,nor,2000,Summer,Alpha,Swimming,100m,Gold",
    "1,Ada,F,24,170,62.5,Northland,NOR,2004,Summer,Beta,Swimming,100m,NA",
    "2,Bo,M,NA,181,80,Southland,SOU,2000,Summer,Alpha,Athletics,100m,",
    "3,Cy,M,29,NA,NA,Eastland,EAS,2000,Winter,Gamma,Skiing,Slalom,Bronze",
    "4,Di,F,25,165,,Eastland,EAS,2000,Summer,Delta,Riding,Jumping,Silver",
    ",Nobody,M,99,250,200,Nowhere,NOW,2000,Summer,Alpha,Swimming,100m,Gold",
]

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 1, 2)
T3 = dt.datetime(2024, 1, 3)


def lines_frame(spark: SparkSession, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


ENTRY_SCHEMA = (
    "ID bigint, Name string, Sex string, Age string, Height string, Weight string, Team string, NOC string, "
    "Year int, Season string, City string, Sport string, Event string, Medal string, load_date timestamp_ntz"
)
