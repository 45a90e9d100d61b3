"""Shape of the physical plans: pushdown, pruning, no Python and no windows."""

import contextlib
import io

from shoplens.plans import monthly
from tests.support import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_extract_pushes_the_period_into_the_scan_and_prunes_columns(spark):
    text = plan_text(monthly.domain_metrics(spark, data_dir("sf0.001")))
    assert "EqualTo(date,2023-09-01)" in text
    assert "source_file" not in text and "loaded_at" not in text
    assert "EvalPython" not in text and "MapInPandas" not in text
    assert "Window" not in text


def test_profiles_run_without_python_or_windows_and_broadcast_the_statistics(spark):
    text = plan_text(monthly.domain_profiles(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "MapInPandas" not in text
    assert "Window" not in text
    assert "BroadcastHashJoin" in text
