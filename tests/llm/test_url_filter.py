import random

import duckdb
from pyspark.sql.functions import lit, spark_partition_id

from tests.compare import assert_same_rows
from tiltbook.llm import queries, queries_sql
from tiltbook.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tiltbook.sources.tables import table_path


def reference_verdict(host, path, rules):
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_match = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "block"),
        default=None,
    )
    return (
        (best_match[0] + best_match[1], best_match[2])
        if best_match
        else (None, "allow")
    )


def test_url_verdicts_query_matches_reference_sql(spark, data_dir):
    expected = (
        duckdb.read_parquet(table_path(data_dir, "pages"))
        .query("pages", queries_sql.URL_VERDICTS)
        .fetchall()
    )
    assert_same_rows(queries.url_verdicts(spark, data_dir), expected)
    assert {row[-1] for row in expected} == {"allow", "block"}


def test_nested_rules_apply_across_range_partitions(spark, sliced):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, 4)))
        return host, "".join(["/", *rng.choices("xy/", k=4)][: rng.randint(0, 5)])

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    addresses = [random_host_and_path() for _ in range(3000)]
    url_rows = [
        (i, f"http://{host}{path}?q=/x") for i, (host, path) in enumerate(addresses)
    ]
    urls_df = spark.createDataFrame(url_rows, "id int, url string")
    verdicts_df = apply_url_rules(
        urls_df, spark.createDataFrame(rules, RULE_SCHEMA)
    ).drop("url")
    assert_same_rows(
        verdicts_df,
        [
            (i, *address, *reference_verdict(*address, rules))
            for i, address in enumerate(addresses)
        ],
    )


def test_hot_url_is_spread_across_partitions(spark):
    urls_df = spark.range(8000).withColumn("url", lit("https://www.hot.example/a"))
    verdicts_df = apply_url_rules(
        urls_df, spark.createDataFrame([("example", "/", "block")], RULE_SCHEMA)
    )
    partition_counts = (
        verdicts_df.groupBy(spark_partition_id(), "verdict").count().collect()
    )
    assert {row.verdict for row in partition_counts} == {"block"}
    assert max(row["count"] for row in partition_counts) < 4000


def test_handles_edge_case_rows(spark):
    long_host = "a." * 50_000 + "org"
    cases = [
        (None, "", "", None, "review"),
        ("org/path", "", "", None, "review"),
        ("x://A.É.ORG", "a.É.org", "", None, "review"),
        ("x://org/a\nb#c://d", "org", "/a\nb", "org/", "block"),
        ("x://org/a\nb#c://d", "org", "/a\nb", "org/", "block"),
        ("x://borg/", "borg", "/", None, "review"),
        ("x://net?/a", "net", "", "net", "allow"),
        (f"x://{long_host}/", long_host, "/", "org/", "block"),
    ]
    rules = [("ORG", "/", "block"), ("org", "/", "allow"), ("net", None, "allow")]
    rules = spark.createDataFrame(
        [*rules, (None, "", "block"), ("borg", "", None)], RULE_SCHEMA
    )
    urls_df = spark.createDataFrame(
        [(1, 2, case[0], 3) for case in cases],
        "key int, row int, url string, verdict int",
    )
    assert_same_rows(
        apply_url_rules(urls_df, rules, default="review"),
        [(1, 2, *case) for case in cases],
    )
    assert apply_url_rules(urls_df, rules.limit(0)).filter(
        "rule IS NULL"
    ).count() == len(cases)
    assert apply_url_rules(urls_df.limit(0), rules).count() == 0
