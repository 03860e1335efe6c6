"""Bodies must be one JSON value and nothing else."""
from strata.streaming.jobs import page_counts

BODIES = {
    '[{"id":1}]': "good",
    ' [{"id":1}]\n': "good",
    "[]": "empty",
    "null": "not_array",
    '{"message":"no"}': "not_array",
    "[1]": "not_array",
    '[{"id":1}][{"id":2}]': "unparsable",
    '[{"id":1}] tail': "unparsable",
    '[{"id":1}]}': "unparsable",
    '[{"id":1}],"x":2': "unparsable",
    '[{"id":1}': "unparsable",
    "": "unparsable",
    None: "unparsable",
}


def test_bad_pages_count_no_records_without_ansi_mode(spark):
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = spark.createDataFrame([("a", b, 200) for b in BODIES], "endpoint string, body string, http_status int").selectExpr("*", "timestamp'2024-01-01' AS requested_at")
        assert page_counts(rows).first().records == 3
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
