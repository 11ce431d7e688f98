"""Actions for replies of a search index, on made-up replies."""

from tidemark.operators.delivery import failure_actions


def test_each_kind_of_reply_has_its_action(spark):
    rows = [(1, 201, None, 1), (2, 429, "es_rejected_execution_exception", 1), (3, 429, "", 9),
            (4, 400, "mapper_parsing_exception", 1), (5, 500, None, 1), (6, -1, "connect_timeout", 1)]
    df = spark.createDataFrame(rows, "id int, http_status int, error_type string, attempt int")
    assert {r.id: r.action for r in failure_actions(df).collect()} == {
        1: "done", 2: "retry", 3: "requeue", 4: "dead_letter", 5: "fail", 6: "fail"}
