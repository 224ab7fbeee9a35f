"""CSV exports of the source tables read back unchanged, including awkward free text."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tidewater.plans import ingest
from tidewater.sources import csv, tables


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_round_trip_equals_source(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    back = ingest.csv_ingest(spark, source)
    assert _multiset(back) == _multiset(tables.read_leads(spark, source))


def test_sales_round_trip_and_no_rejects(spark, data_dir):
    source = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="tidewater-csv-test-")
    csv.write_csv(tables.read_leads(spark, source), f"{out}/leads")
    csv.write_csv(tables.read_sales(spark, source), f"{out}/sales")
    got = ingest.ingest_csv(spark, f"{out}/leads", f"{out}/sales")
    assert _multiset(got.sales) == _multiset(tables.read_sales(spark, source))
    assert got.rejects.count() == 0


def test_awkward_text_survives(spark):
    # Made-up free text covering padding, quotes, commas, line breaks, Arabic and emoji.
    texts = [None, "", " ", "\t pad \t", 'say "hi", ok', "two\nlines", "\r\nx", "أي وقت", "☎️ 📞", "\\", "a,b", "\\N", "\\\\N", "\\N "]
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [(i, t, 0.1 + i / 3, ts) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id bigint, txt string, x double, at timestamp_ntz")
    out = tempfile.mkdtemp(prefix="tidewater-csv-test-")
    csv.write_csv(df, f"{out}/t")
    back, rejects = csv.read_csv(spark, f"{out}/t", "id bigint, txt string, x double, at timestamp_ntz")
    assert _multiset(back) == _multiset(df)
    assert rejects.count() == 0


def test_empty_table_survives(spark, tmp_path):
    csv.write_csv(spark.createDataFrame([], "id bigint, txt string"), str(tmp_path / "t"))
    back, rejects = csv.read_csv(spark, str(tmp_path / "t"), "txt string, id bigint")
    assert back.columns == ["txt", "id"] and back.count() == rejects.count() == 0


def test_unparsable_line_goes_to_rejects(spark):
    out = tempfile.mkdtemp(prefix="tidewater-csv-test-")
    path = f"{out}/bad.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('"id","txt"\n"1","fine"\n"not a number","oops"\n')
    back, rejects = csv.read_csv(spark, path, "id bigint, txt string")
    assert [tuple(r) for r in back.collect()] == [(1, "fine")]
    bad = rejects.collect()
    assert len(bad) == 1 and "not a number" in bad[0]["raw"] and bad[0]["file"].endswith("bad.csv")


def test_other_dialects_are_read_with_options(spark, tmp_path):
    (tmp_path / "other.csv").write_text("id;txt\n1;'a,b;c'\n2;\n", encoding="utf-8")
    back, rejects = csv.read_csv(spark, str(tmp_path / "other.csv"), "id bigint, txt string", sep=";", quote="'", nullValue="", multiLine="false")
    assert _multiset(back) == [(1, "a,b;c"), (2, None)] and rejects.count() == 0


def test_dialect_with_decimal_commas_and_its_own_column_order(spark, tmp_path):
    # Made-up records: quoted empty text, an amount with grouping, an unreadable amount, a line break, amounts of another dialect.
    lines = ["more;txt;x;id", 'a;"";1.234,5;1', 'b;;;2', 'c;"say ""hi""; \\N\nthen";-0,25;3', 'd;"oops";1,2,3;4', 'e;"late";7;x', 'f;"point";1234.5;5', 'g;"short";1.5;6']
    (tmp_path / "other.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    back, rejects = csv.read_csv(spark, str(tmp_path / "other.csv"), "id bigint, txt string, x double", decimal=",", sep=";", nullValue="")
    assert _multiset(back) == [(1, "", 1234.5), (2, None, None), (3, 'say "hi"; \\N\nthen', -0.25)]
    bad = sorted(r["raw"] for r in rejects.collect())
    assert len(bad) == 4 and "1,2,3" in bad[0] and bad[1] == lines[5] and "1234.5" in bad[2] and "1.5" in bad[3]
    assert all(r["file"].endswith("other.csv") for r in rejects.collect())
    with pytest.raises(ValueError, match="lacks the columns other"):
        csv.read_csv(spark, str(tmp_path / "other.csv"), "other string", sep=";")


def test_round_trip_matches_sql(spark, data_dir):
    from tests.oracle import assert_same, duck

    source = f"{data_dir}/sf0.001"
    assert_same(ingest.csv_ingest(spark, source), duck(source), ingest.CSV_INGEST_SQL)
