"""Feed and price files: strict parsing, files of any size, and surplus columns."""

import json
import os

from pyspark.sql import functions as F

from shelfline.functions.json_fields import as_canonical_json, as_text, parse_record, without_exponents
from shelfline.jobs import BatchLoader
from shelfline.sources.price_files import price_batches, read_price_csv
from shelfline.sources.product_feeds import array_elements, dropped_records, read_feed_files
from shelfline.streaming.feeds import product_rows_of_batch
from shelfline.tables import Workspace

# A made-up product record.
RECORD = ('{"Manufacturer": "Acme", "SKU": "A-%d", "Category": "Tools", "Title": "Hammer", "Details": "%s", '
          '"UpdatedOnUTC": "2024-01-01T00:00:00Z"}')


def test_text_after_a_json_value_is_malformed(spark):
    texts = ['{"a": 1}', "null", "[1, 2]", '"x"', '{"a": 1}}', '{"a": 1} xyz', "1, 2", "1], [2", "", "{", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    good = rows.where(parse_record(F.col("t")).isNotNull()).select("i").collect()
    assert sorted(r.i for r in good) == [0, 1, 2, 3]


def test_array_elements():
    assert list(array_elements(' [ {"a": [1]} , 2,"x" ] \n')) == ['{"a": [1]}', "2", '"x"']
    assert list(array_elements("[]")) == []
    assert list(array_elements("[1] x")) == ["1", None]
    assert list(array_elements("[1, {")) == ["1", None]
    assert list(array_elements('{"a": 1}')) == [None]


def test_feed_file_above_128_mib(spark, scratch_dir):
    path = os.path.join(scratch_dir, "large.json")
    with open(path, "w") as file:
        file.write("[" + ",".join(RECORD % (i, "x" * 1_000_000) for i in range(136)) + "]")
    rows = read_feed_files(spark, path)
    assert rows.where("json_ok AND complete AND ts_ok").count() == 136


def test_streamed_feeds_are_parsed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Made-up feeds: one with two records, one without any, one that is no JSON.
    texts = [("/in/1.json", f"[{RECORD % (1, 'x')}, {RECORD % (2, 'y')}]"), ("/in/2.json", "[]"), ("/in/3.json", "[")]
    batch = spark.createDataFrame(texts, "file_path string, value string").mapInArrow(counted, "file_path string, value string")
    manifest = spark.range(1, 4).selectExpr("string(id) AS file_key", "id AS feed_id", "string(id) AS file_name",
                                            "timestamp_ntz'2024-01-02 00:00:00' AS delivered_at")
    rows, loads = product_rows_of_batch(batch, manifest)
    before = read.value
    assert sorted((r.load_id, r.sku) for r in rows.collect()) == [(1, "A-1"), (1, "A-2")]
    assert sorted((r.load_id, r.status, r.reason) for r in loads.collect()) == [(1, "loaded", None), (3, "failed", "invalid_json")]
    assert read.value == before > 0


def test_many_files_are_listed_by_few_tasks(spark, scratch_dir):
    paths = [os.path.join(scratch_dir, f"{i}.json") for i in range(100)]
    for path in paths:
        with open(path, "w") as file:
            file.write("[]")
    spark.sparkContext.setJobGroup("many-files", "list many files")
    try:
        assert read_feed_files(spark, paths).count() == 0
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("many-files") for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= 64


def _records(spark, folder, large):
    """The elements of each file of a folder, in no order; None for a file that is not valid JSON."""
    found = {}
    for r in read_feed_files(spark, folder, large).collect():
        found.setdefault(r.file_path.rpartition("/")[2], []).append(r)
    return {name: sorted(str(r[2:]) for r in rows) if all(r.json_ok for r in rows) else None for name, rows in found.items()}


def test_blocks_of_a_large_file_give_the_same_elements(spark, scratch_dir):
    # Made-up records with braces, quotes and escapes inside strings, and elements that are no objects.
    odd = ['},{', '"', '\\', '\\"}', '{"a": "}"}', 'x' * 700, '', 'é漢🙂}', ']', '[{']
    rows = [{"Manufacturer": i, "SKU": "s", "Category": "c", "Title": odd[i % 10], "UpdatedOnUTC": "2024-01-01",
             "Details": [{"n": {"}": odd[i * 7 % 10]}}, {}]} for i in range(400)]
    rows[50:50] = [1, "},{", [{"a": 1}, [{}]], None, {}]
    texts = {"compact": json.dumps(rows, separators=(",", ":")), "spread": "\n " + json.dumps(rows, indent=2, ensure_ascii=False) + "\n",
             "no-objects": json.dumps([1, "a" * 3000, [2]]), "empty": " [ ] ", "nested": json.dumps([rows]), "last": json.dumps(rows + [7])}
    good = json.dumps(rows)
    broken = {"cut": good[:9000], "comma": good[:-1] + ",]", "first": "[," + good[1:], "missing": good.replace("}, {", "} {", 1),
              "double": good.replace("}, {", "},, {", 1), "after": good + "]", "two": good + good, "bare": good[1:-1], "object": json.dumps(rows[0]),
              "quote": good.replace('"SKU"', '"SKU', 1), "closed": good.replace("}, {", "}], {", 1)}
    for name, text in {**texts, **broken}.items():
        with open(os.path.join(scratch_dir, name), "w") as file:
            file.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = _records(spark, scratch_dir, 0)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == _records(spark, scratch_dir, 1 << 30)
    assert {name for name, rows in found.items() if rows is None} == set(broken)
    assert len(found["compact"]) == 405 and set(texts) - set(found) == {"empty"}


def test_surplus_columns_fail_a_price_file(spark, scratch_dir):
    # Made-up price lists: one with a fifth column, one with a fifth cell, one valid.
    texts = {"a": "manufacturer,sku,price,quantity,discount\nAcme,A-1,1.5,2,3\n",
             "b": "manufacturer,sku,price,quantity\nAcme,A-1,1.5,2,3\n",
             "c": "manufacturer,sku,price,quantity\nAcme,A-1,1.5,2\n"}
    for name, text in texts.items():
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w") as file:
            file.write(text)
    headers, lines = read_price_csv(spark, scratch_dir)
    name = F.regexp_extract("file_path", r"(\w)\.csv$", 1)
    files = headers.select(name.alias("price_file_id"), F.lit("North").alias("distributor"), name.alias("file_name"),
                           "header", F.lit("2024-01-01").cast("timestamp_ntz").alias("delivered_at"))
    _, status = price_batches(files, lines.withColumn("price_file_id", name))
    assert {r.price_file_id: r.reason for r in status.collect()} == {"a": "bad_header", "b": "bad_quantity", "c": None}


def test_numbers_print_as_shortest_decimals(spark):
    texts = {"1e2": "100", "1.0e0": "1", "-2.50E+1": "-25", "1.5e-7": "0.00000015", "12.25e1": "122.5", "0e5": "0", "7": "7",
             "1.0": "1", '"1e2"': "1e2", '{"b": [1e2, "x 1e2 \\" 3E4"], "a": {"c": 2E-2}}': '{"a":{"c":0.02},"b":[100,"x 1e2 \\" 3E4"]}',
             '"open 1e2': None, "[1e2": None, "1e": None, "01e2": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("doc", parse_record(without_exponents(F.col("t"))))
    found = {r.t: r.text if r.t.startswith(('"', "-")) or r.t[0].isdigit() else r.json for r in
             rows.select("t", as_text(F.col("doc")).alias("text"), as_canonical_json(F.col("doc")).alias("json")).collect()}
    assert found == texts


def test_files_load_from_their_paths(spark, scratch_dir):
    # Made-up deliveries; names repeat, so the folders tell files apart.
    header = "Manufacturer,SKU,Price,Quantity"
    texts = {"1/a+b c.csv": header + '\n"Acme, Inc.",A-1,1.5,2\nAcme,A-2,N/A\n', "2/a+b c.csv": header + "\n", "3/p.csv": "",
             "4/p.csv": header + ",\nAcme,A-1,1.5,2,\n", "5/p.csv": header + "\nAcme,A-1,1.5,,\n",
             "1/f.json": f"[{RECORD % (1, 'x')},\n{RECORD % (1, 'x')}]", "2/f.json": "[]", "3/f.json": "", "4/f.json": "[1, "}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(os.path.join(scratch_dir, "in", name)), exist_ok=True)
        with open(os.path.join(scratch_dir, "in", name), "w") as file:
            file.write(text)
    listed = spark.createDataFrame([(int(n[0]), n, f"{scratch_dir}/in/{n}") for n in texts], "id long, file_name string, path string").withColumns(
        {"delivered_at": F.lit("2024-01-01").cast("timestamp_ntz"), "distributor": F.lit("North")})
    loader = BatchLoader(Workspace(spark, f"{scratch_dir}/tables"))
    loader.load_price_files(listed.where("file_name LIKE '%csv'").withColumnRenamed("id", "price_file_id"))
    loader.load_product_files(listed.where("file_name LIKE '%json'").withColumnRenamed("id", "feed_id"))
    found = {(r.kind, r.file_id): (r.status, r.rows_loaded, r.error) for r in loader.outcomes().collect()}
    assert found == {("price", 1): ("loaded", 2, None), ("price", 2): ("empty", 0, None), ("price", 3): ("failed", 0, "bad_header"),
                     ("price", 4): ("failed", 0, "bad_header"), ("price", 5): ("failed", 0, "bad_quantity"),
                     ("product", 1): ("loaded", 2, None), ("product", 2): ("empty", 0, None),
                     ("product", 3): ("failed", 0, "invalid_json"), ("product", 4): ("failed", 0, "invalid_json")}
    assert sorted((r.manufacturer, r.price, r.quantity) for r in loader.raw_prices().collect()) == [("Acme", None, None), ("Acme, Inc.", 1.5, 2)]
    assert loader.raw_products().count() == 2


def test_dropped_records_come_from_one_pass_over_the_elements(spark):
    feeds = spark.createDataFrame([(1,), (2,)], "feed_id long")
    # Made-up elements: feed 2 isn't valid JSON, and feed 3 isn't listed.
    records = spark.createDataFrame(
        [(1, 1, 0, '{"SKU":"A","Category":null,"Title":"t","Details":{},"UpdatedOnUTC":"x"}'), (2, 2, 0, "{}"), (3, 2, 1, "{"), (4, 3, 0, "{}")],
        "record_id long, feed_id long, position int, record string")
    dropped = dropped_records(feeds, records)
    assert [tuple(r) for r in dropped.collect()] == [(1, 1, 0, ["Manufacturer"])]
    assert "parse_json" not in dropped._jdf.queryExecution().optimizedPlan().toString()


def test_lines_of_price_files_are_numbered_without_a_shuffle(spark, scratch_dir):
    # Made-up price lists.
    for name, size in {"a": 3, "b": 1, "c": 0}.items():
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w") as file:
            file.write("manufacturer,sku,price,quantity\n" + "".join(f"Acme,{name}-{i},1.5,2\n" for i in range(1, size + 1)))
    headers, lines = read_price_csv(spark, scratch_dir)
    assert headers.count() == 3
    assert sorted((r.sku, r.line_no) for r in lines.collect()) == [("a-1", 1), ("a-2", 2), ("a-3", 3), ("b-1", 1)]
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan
