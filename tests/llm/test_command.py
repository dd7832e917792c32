from __future__ import annotations

from lmfeed.llm.__main__ import main
from lmfeed.llm.queries import read_table
from lmfeed.llm.tasks import BATCH_BYTES_SETTING, prepare_tasks
from lmfeed.sources.store import Table
from tests.helpers import assert_rows, data_dir, collect_sorted


def test_cli_writes_query_result(spark, folder):
    input_dir = data_dir("sf0.001")
    main(["formatted_conversations", "--data-dir", input_dir, "--output-dir", folder])
    turn_counts_df = (
        read_table(spark, input_dir, "conversations").groupBy("conv_id").count()
    )
    assert_rows(
        Table(spark, folder).read().select("conv_id", "n_turns"),
        collect_sorted(turn_counts_df),
    )


def test_prepare_tasks_preserves_configured_batch_limit(spark, configure):
    configure(BATCH_BYTES_SETTING, "9m")
    prepare_tasks(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "9m"
