"""CSV files, what changed between two publications, and loads into a database."""

import pytest
from pyspark.sql import functions as F

from feedfold.plans import changes, covid, pipeline, summary
from feedfold.plans.csv_feeds import stage_csv_files
from feedfold.sources.feeds import read_table, read_tables
from feedfold.sources.files import CSV_MISSING_TOKENS, read_csv, write_csv
from feedfold.sources.tables import JdbcStore

# Text made up to be hard to keep: spaces, quotes, separators, line breaks and escapes.
HARD_TEXT = ["a", " lead", "trail ", "a,b", 'q"q', '"', '""', "x\ny", "x\r\ny", "x\ry", "\\", '\\"', "\t", "\n", " ", "'", "é ", "#c"]


def test_csv_keeps_text_exactly(spark, tmp_path):
    rows = spark.createDataFrame([(i, v, float("nan")) for i, v in enumerate([*HARD_TEXT, *CSV_MISSING_TOKENS, None])], "i long, v string, x double")
    write_csv(rows, f"{tmp_path}/t", rows_per_file=7)
    back = {r.i: (r.v, r.x) for r in read_csv(spark, f"{tmp_path}/t", rows.schema, multiline=True, by="position").collect()}
    assert back == {i: (v, None) for i, v in enumerate([*HARD_TEXT, *[None] * (len(CSV_MISSING_TOKENS) + 1)])}


@pytest.mark.parametrize("files", [["a,b\n1,2\n1,2,3\n"], ["a,b\n1,2\n1\n"], ["a,b\n1,2\n", "a,b,c\n"], ["a,b,c\n1,2,3\n"]])
def test_other_column_count_fails(spark, tmp_path, files):
    for i, text in enumerate(files):
        (tmp_path / f"{i}.csv").write_text(text)
    schema = spark.createDataFrame([], "x string, y string").schema
    with pytest.raises(Exception, match="columns|MALFORMED|header|FAILED_READ"):
        read_csv(spark, str(tmp_path), schema, multiline=True, by="position").select("x").collect()


def test_staged_csv_files_give_control_totals(spark, odd, tmp_path):
    files = {}
    for feed in covid.FEEDS:
        files[feed.label] = f"{tmp_path}/{feed.label}"
        write_csv(read_table(spark, odd, feed.table).select(*feed.names), files[feed.label])
    store = pipeline.fresh_store(spark, "staging")
    for _ in range(2):
        report = {(r.table_name, r.column_name): r for r in stage_csv_files(spark, files, store, {"daily_cases": "cases"}).collect()}
    assert sorted(store.tables()) == ["cases", "indicators", "vaccinations"] and len(report) == 83
    cases = read_table(spark, odd, "case_reports").toPandas()
    row = report["cases", "dailyconfirmed"]
    assert (row.n_rows, row.n_missing) == (len(cases), cases.dailyconfirmed.isna().sum()) and row.total == cases.dailyconfirmed.sum()
    codes = cases.country_code.map(lambda v: None if v in CSV_MISSING_TOKENS else v)
    row = report["cases", "country_code"]
    assert (row.n_missing, row.total) == (codes.isna().sum(), codes.fillna("0").str.len().sum())
    direct = pipeline.stage_feeds(spark, odd, other := pipeline.fresh_store(spark, "staging"))
    assert direct.count() == 3
    for name in ("vaccinations", "indicators"):  # a field reading NA is missing in a file, a value in a table
        texts = [f.name for f in store.read(name).schema if f.dataType.simpleString() == "string"]
        a, b = (s.read(name).drop(*texts) for s in (store, other))
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_changes_turn_the_earlier_table_into_the_later(spark, odd):
    store = pipeline.fresh_store(spark, "changes")
    found = {(r.country, r.measure): r for r in changes.summary_changes(spark, odd, store, "totals").collect()}
    feeds = list(read_tables(spark, odd, [f.table for f in covid.FEEDS]).values())
    before = [df.where(F.col("landed_at") <= F.lit(changes.EARLIER_REFRESH)) for df in feeds]
    old = {r.country: r.asDict() for r in pipeline.publish(summary.country_summary(*before, steady_ties=True), pipeline.fresh_store(spark, "changes")).collect()}
    new = {r.country: r.asDict() for r in store.read("totals").collect()}
    expected = {(c, m): (old.get(c, {}).get(m), v) for c, row in new.items() for m, v in row.items()
                if m != "country" and (c not in old or old[c][m] != v)}
    assert {k: (r.old_value, r.new_value) for k, r in found.items()} == expected and expected
    same = changes.publish_changes(summary.country_summary(*feeds, steady_ties=True), store, "totals")
    assert same.count() == 0


def test_keys_of_one_side_change_in_every_measure(spark):
    old, new = (spark.createDataFrame(rows, "country string, a long, b decimal(20,2)") for rows in ([("x", 1, None), ("y", 1, None)], [("x", 1, None), ("z", 0, None)]))
    rows = {(r.country, r.measure, r.old_value, r.new_value) for r in changes.changed_values(old, new).collect()}
    assert rows == {("y", "a", 1, None), ("z", "a", None, 0)}


class FolderStore(JdbcStore):
    """Stands in for a database: tables are folders, and chosen writes happen twice, as a repeated task's do."""

    def __init__(self, spark, folder, doubled=()):
        super().__init__(spark, "")
        self.folder, self.doubled, self.writes = folder, set(doubled), 0

    def _write(self, name, df, mode, column_types=None):
        self.writes += 1
        df.write.mode(mode).parquet(f"{self.folder}/{name}")
        if self.writes in self.doubled:
            df.limit(3).write.mode("append").parquet(f"{self.folder}/{name}")

    def read(self, name, predicates=None):
        table = self.spark.read.parquet(f"{self.folder}/{name}")
        if predicates is None:
            return table
        parts = [table.where(p) for p in predicates]
        for part in parts[1:]:
            parts[0] = parts[0].union(part)
        return parts[0]


def test_loaded_tables_hold_each_row_once(spark, odd, tmp_path):
    store = FolderStore(spark, str(tmp_path), doubled=[2, 4])
    staged = pipeline.stage_feeds_jdbc(spark, odd, store)
    direct = summary.country_summary(*read_tables(spark, odd, [f.table for f in covid.FEEDS]).values())
    key = {r.country: r for r in staged.collect()}
    assert key.keys() == {r.country for r in direct.collect()}
    assert all(r.totalconfirmed == key[r.country].totalconfirmed and abs(r.gdp_per_capita - key[r.country].gdp_per_capita) < 0.011 for r in direct.collect())
    with pytest.raises(ValueError, match="columns"):
        store.append("vaccinations", spark.range(1))


def test_publishing_is_repeated_until_the_rows_are_right(spark, odd, tmp_path):
    # Writes 1 and 2 belong to the rejected keys, of which there may be none to double.
    store = FolderStore(spark, str(tmp_path), doubled=[2])
    published = pipeline.publish_summary(spark, odd, store)
    assert published.count() == published.select("country").distinct().count() > 0
    always = FolderStore(spark, str(tmp_path), doubled=range(9))
    with pytest.raises(RuntimeError, match="attempts"):
        always.replace("numbers", spark.range(5))
