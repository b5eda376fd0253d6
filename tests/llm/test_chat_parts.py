"""Tests for splitting long conversations into multiple examples. All turns are synthetic."""

from pyspark.sql.functions import col, lit, size

from casebridge.llm import chat, jobs
from tests.support import make_df, rows


def test_short_conversations_are_not_split(spark, corpus):
    unsplit_df = chat.format_conversations(
        jobs.read_table(spark, corpus, "conversations")
    )
    assert rows(
        jobs.chat_examples(spark, corpus), " ".join(unsplit_df.columns)
    ) == rows(unsplit_df)


def test_parts_of_skewed_conversation_concatenate_to_full_text(spark):
    turns = spark.range(3000).selectExpr(
        "if(id < 1000, -1, id div 2) AS conv_id",
        "if(id < 1000, id, id % 2) AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat('</s>', id) AS text",
    )
    parts = chat.format_conversation_parts(turns, block_turns=100).filter(
        "conv_id = -1"
    )
    part_rows = rows(
        parts.withColumn("turns", size(chat.parse_turns(col("text")))).drop("segments")
    )
    assert [row[3:] for row in part_rows] == [(True, 1000, 100)] * 10
    [(full_text,)] = rows(
        chat.format_conversations(turns).filter("conv_id = -1"), "text"
    )
    assert "<s>" + "".join(row[2].removeprefix("<s>") for row in part_rows) == full_text


def test_splitting_handles_edge_cases(spark):
    edge_case_rows = [
        (None, 0, "user", None),
        (None, 2, "assistant", "a"),
        *[(1, None, "user", "q")] * 2,
    ]
    turns = make_df(
        spark, "conv_id long, turn long, role string, text string", edge_case_rows
    )
    turns = turns.withColumns(dict.fromkeys(["part", "conversation"], lit("extra")))
    assert rows(
        chat.format_conversation_parts(turns, block_turns=2), "conv_id part text valid"
    ) == [
        (1, None, "<s>[INST]q[/INST][INST]q[/INST]", False),
        (None, 0, "<s>[INST][/INST]", True),
        (None, 1, "<s>[ANSWER]a</s>", True),
    ]
    assert chat.format_conversation_parts(turns.filter("turn < 0")).collect() == []
