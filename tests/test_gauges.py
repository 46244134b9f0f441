from cupel.monitoring.gauges import build_check_gauges, write_gauges
from tests.support import frame, rows

HISTORY_SCHEMA = """
    table string, layer string, check_name string, run_ts string,
    passed boolean, severity string, metric_value double, threshold double
"""


def test_exports_worst_result_of_latest_run_with_escaped_labels(spark, tmp_path):
    check_key = ('a "b"\\\n', "gold", "freshness:time")
    results = [
        (*check_key, "2024-01-01T00:00:00", True, "critical", 1.0, 24.0),
        (*check_key, "2024-01-02T00:00:00", False, "warning", float("inf"), 24.0),
        (*check_key, "2024-01-02T00:00:00", True, "critical", 2.0, 24.0),
    ]
    write_gauges(
        build_check_gauges(frame(spark, HISTORY_SCHEMA, results)),
        str(tmp_path / "gauges"),
    )
    labels = r'{table="a \"b\"\\\n",layer="gold",check_name="freshness:time"}'
    values = {"blocking": "0.0", "failed": "1.0", "threshold": "24.0", "value": "Inf"}
    expected = [
        (f"cupel_check_{name}{labels} {value}",) for name, value in values.items()
    ]
    assert rows(spark.read.text(str(tmp_path / "gauges"))) == expected
