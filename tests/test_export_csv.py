"""Reading raw export CSV files, each aligned by its own header."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.testing import assertDataFrameEqual

from sesong.operators.warehouse import sales_fact
from sesong.plans.lines import compare_export_files
from sesong.sources import export_csv
from sesong.sources.export_csv import read_export_folder
from tests.conftest import LINE_SCHEMA

# Made-up export files: the second has reordered columns and float-like date
# parts; the first has both decimal marks, a repeated line, a partial date and
# a totals line.  The dictionary names one product twice.
DATA_A = """År,Måned,Dag,Varegruppe,Antall,Beløp m/mva
2019,5,1,Iskrem,2,"35,00"
2019,5,1,Iskrem,2,"35,00"
2019,4,30,Softis,1,30.0
2020,2,29,Kaffe,2.9,"1234,5"
2019,6,NA,Suppe,1,10
,,,,8,"1344,50"
"""
DATA_B = """Varegruppe,Beløp m/mva,Antall,Dag,Måned,År
Vaffel,45,1,31.0,8.0,2023.0
Kaffe,"-20,00",-1,1,9,2023
Kaffe,,1,2,9,2023
"""
DICTIONARY = """ID,NO,EN,CZ
1,Iskrem,Ice cream,Zmrzlina
2,Softis,Ice cream,Zmrzlina
9,Kaffe,Filter coffee,Překapávaná káva
3,Kaffe,Coffee,Káva
"""


def write(folder):
    for name, text in (("Data_2019-05_b1_r1.csv", DATA_A), ("Data_2023-09_b2_r1.csv", DATA_B),
                       ("dictionary.csv", DICTIONARY)):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(text)


def test_lines_are_aligned_by_their_own_header(spark, scratch):
    write(scratch)
    t = read_export_folder(spark, scratch)
    got = {(r.export_file, r.line_no): (r.ar, r.maned, r.dag, r.varegruppe, r.antall, r.belop_m_mva)
           for r in t.lines.collect()}
    assert got[("Data_2023-09_b2_r1.csv", 2)] == ("2023.0", "8.0", "31.0", "Vaffel", "1", "45")
    assert got[("Data_2019-05_b1_r1.csv", 5)] == ("2020", "2", "29", "Kaffe", "2.9", "1234,5")
    assert got[("Data_2019-05_b1_r1.csv", 7)] == (None, None, None, None, "8", "1344,50")
    assert t.lines.count() == 9
    files = {r.file_name: r for r in t.files.collect()}
    assert files["Data_2023-09_b2_r1.csv"].header_line.startswith("Varegruppe,")
    assert (files["Data_2019-05_b1_r1.csv"].batch, files["Data_2019-05_b1_r1.csv"].revision) == ("b1", 1)
    assert files["Data_2019-05_b1_r1.csv"].period_end == dt.date(2019, 5, 31)
    rows = {r.row_no: (r.name_no, r.name_en) for r in t.dictionary.collect()}
    assert rows == {1: ("Iskrem", "Ice cream"), 2: ("Softis", "Ice cream"), 3: ("Kaffe", "Filter coffee"),
                    4: ("Kaffe", "Coffee")}


def test_fact_from_csv_files(spark, scratch):
    write(scratch)
    t = read_export_folder(spark, scratch)
    got = sorted(map(tuple, sales_fact(t.lines, t.files, t.dictionary).collect()), key=str)
    assert got == sorted([
        ("Ice cream", 2, D("35.00"), dt.date(2019, 5, 1)), ("Ice cream", 2, D("35.00"), dt.date(2019, 5, 1)),
        ("Ice cream", 1, D("30.00"), dt.date(2019, 4, 30)), ("Coffee", 2, D("1234.50"), dt.date(2020, 2, 29)),
        ("Vaffel", 1, D("45.00"), dt.date(2023, 8, 31)), ("Coffee", -1, D("-20.00"), dt.date(2023, 9, 1)),
        ("Coffee", 1, None, dt.date(2023, 9, 2))], key=str)


def test_quoted_extra_and_missing_columns(spark, scratch):
    # Made-up exports: a quoted header with a seventh column first, and one without the quantity.
    with open(f"{scratch}/Data_a.csv", "w", encoding="utf-8") as out:
        out.write('"Merknad","År","Måned","Dag","Varegruppe","Antall","Beløp m/mva"\n"a, b","2023","5","1","Iskrem","2","35,00"\n')
    with open(f"{scratch}/Data_b.csv", "w", encoding="utf-8") as out:
        out.write('År,Måned,Dag,Varegruppe,Beløp m/mva\n2023,6,2,Kaffe,"10,00"\n')
    lines, _ = export_csv.read_export_lines(spark, f"{scratch}/Data_*.csv")
    assert sorted(map(tuple, lines.collect())) == [
        ("Data_a.csv", 2, "2023", "5", "1", "Iskrem", "2", "35,00"),
        ("Data_b.csv", 2, "2023", "6", "2", "Kaffe", None, "10,00")]


def test_files_are_compared_with_the_line_table(spark, scratch):
    # Made-up exports: line breaks, doubled quotes and blank lines in one, only a header in the other.
    with open(f"{scratch}/Data_a.csv", "w", encoding="utf-8", newline="") as out:
        out.write('\ufeffMerknad,År,Måned,Dag,Varegruppe,Antall,Beløp m/mva\r\n"a\r\n""b"", c",2023,5,1, Is ,2,"35,00"\r\n\r\n'
                  ',2023,5,2,Kaffe,"NA","1,00"\r\n,2023,5,3,Te,1,2\r\n')
    with open(f"{scratch}/Data_b.csv", "w", encoding="utf-8") as out:
        out.write("År,Måned,Dag,Varegruppe,Antall,Beløp m/mva")
    rows = [("Data_a.csv", 2, "2023", "5", "1", " Is ", "2", "35,00")] * 2 + [
        ("Data_a.csv", 3, "2023", "5", "2", "Kaffe", None, "1,50"), ("Data_b.csv", 2, "2023", "5", "2", "Kaffe", "1", "1"),
        ("Data_c.csv", 2, "2023", "5", "2", "Kaffe", "1", "1")]
    got = compare_export_files(spark, scratch, spark.createDataFrame(rows, LINE_SCHEMA))
    assert sorted(map(tuple, got.collect())) == [
        ("Data_a.csv", 2, "2023", "5", "1", " Is ", "2", "35,00", "same"),
        ("Data_a.csv", 3, "2023", "5", "2", "Kaffe", None, "1,00", "different"),
        ("Data_a.csv", 4, "2023", "5", "3", "Te", "1", "2", "text_only"),
        ("Data_b.csv", 2, None, None, None, None, None, None, "table_only")]


@pytest.mark.parametrize("piece_chars", [1, 40, 300])
def test_large_files_are_read_in_pieces(spark, scratch, piece_chars):
    # Made-up records: quoted line breaks, doubled and stray quotes, blank lines and short records.
    rng = random.Random(piece_chars)
    values = ["", "a", 'say ""x""', "two\nlines", "\r\n\n", ",", "x" * 50, "line\n\"\"\nline", "é"]
    for name, end in (("a", "\n"), ("b", "\r\n")):
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8", newline="") as out:
            out.write(f"\ufeffkey,note,left out,more{end}")
            for i in range(150):
                out.write(rng.choice([f'{i},"{rng.choice(values)}",5" pipe,"{rng.choice(values)}"', f"{i},plain", "", f'{i},""']) + end)
    columns = {"more": "more", "key": "key", "note": "note", "absent": "absent"}
    whole = export_csv.read_records(spark, scratch, columns)
    assert whole.count() > 200
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)  # so that each file is split
    try:
        pieces = export_csv.read_records(spark, scratch, columns, whole_file_bytes=100, piece_chars=piece_chars)
        assert pieces.where("line_no > 1").count() == whole.count()
        assertDataFrameEqual(pieces, whole)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
