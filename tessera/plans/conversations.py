"""Conversation turns: per-turn history, question-answer training texts and length batches.

Order inside a conversation is (turn, role, text); exact duplicate rows count once.  Next turns and the
global length ordering of ``batch_by_length`` come from distributed sort positions (no window holds a
whole conversation or the whole table); only a turn's history, whose size is the output itself, is a
window per conversation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import retrieval as R
from tessera.operators.ordering import successors, with_positions
from tessera.plans.documents import PassageSearch, stored_passages
from tessera.session import checkpoint_root, work_dir
from tessera.sources.tables import read_table

DEFAULT_INSTRUCTION = "Use the following pieces of context to answer the question at the end."


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "conversations").dropDuplicates()


def conversation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each user turn with the (role, text) of every earlier turn of its conversation, in order."""
    c = conversations(spark, folder)
    earlier = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    # rows without a turn are never earlier than another row, and have no earlier rows themselves
    entry = F.when(F.col("turn").isNotNull(), F.struct("turn", "role", "text"))
    hist = F.when(F.col("turn").isNotNull(), F.array_sort(F.collect_list(entry).over(earlier)))
    out = c.withColumn("h", hist).where(F.col("role") == "user")
    return out.select("conv_id", "turn", F.col("text").alias("question"),
                      F.transform(F.coalesce("h", F.array().cast("array<struct<turn:bigint,role:string,text:string>>")),
                                  lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("history"))


def question_answer_pairs(c: DataFrame) -> DataFrame:
    """User turns with the assistant turn right after them: conv_id, pos (their order), turn, context (the text of the
    first system turn, '' without one), question and answer.

    The next row of a conversation comes from global positions in (conv_id, turn, role, text) order and an
    equi-join on position + 1, so even a conversation holding most of the rows is spread over tasks.
    """
    system = (
        c.where(F.col("role") == "system").groupBy("conv_id")
        .agg(F.min_by(F.struct("text"), F.struct("turn", "role", "text")).alias("system"))
    )
    positioned = with_positions(c.select("conv_id", "turn", "role", "text"), ["conv_id", "turn", "role", "text"])
    nxt = successors(positioned, ["conv_id"], ["role", "text"])
    pairs = nxt.where((F.col("role") == "user") & (F.col("next_role") == "assistant"))
    context = F.when(F.col("system").isNull(), "").otherwise(F.col("system.text"))
    return pairs.join(system, "conv_id", "left").select(
        "conv_id", "pos", "turn", context.alias("context"), F.col("text").alias("question"), F.col("next_text").alias("answer"))


def training_texts(c: DataFrame, instruction: str = DEFAULT_INSTRUCTION) -> DataFrame:
    """The question-answer pairs as texts, with the conversation's system turn as context."""
    text = F.concat(F.lit(instruction + "\n\n"), F.coalesce("context", F.lit("")), F.lit("\n\n### Question: "),
                    F.coalesce("question", F.lit("")), F.lit("\n### Answer: "), F.coalesce("answer", F.lit("")))
    return question_answer_pairs(c).select("conv_id", "turn", text.alias("text"))


#: One training file: an array of such records.
TRAINING_RECORDS = "array<struct<Context: string, Question: string, Answer: string>>"


def load_training_files(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Question-answer records of the JSON documents in ``folder``, each file being one document with an array of records.

    Returns what it wrote below ``out``: (conv_id from the file's name, record_no from 0, context, question, answer), and the
    names of files that are no valid JSON, which give no record and don't keep others from loading.  Spark passes over files without any byte.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), F.decode("content", "UTF-8").alias("value")) \
        .withColumn("readable", F.try_parse_json("value").isNotNull())
    files.where("readable").select(F.expr("try_cast(replace(file, '.json') as bigint)").alias("conv_id"),
                                   F.posexplode(F.from_json("value", TRAINING_RECORDS)).alias("record_no", "r")) \
        .select("conv_id", "record_no", F.col("r.Context").alias("context"), F.col("r.Question").alias("question"), F.col("r.Answer").alias("answer")) \
        .write.parquet(f"{out}/records")
    files.where(~F.col("readable")).select("file").write.parquet(f"{out}/unreadable")
    return spark.read.parquet(f"{out}/records"), spark.read.parquet(f"{out}/unreadable")


def answer_turns(turns: DataFrame, search: PassageSearch, model: Callable[[list[str]], list[str]] | None = None, k: int = 3) -> DataFrame:
    """Every user turn of ``turns`` (rows of ``conversation_history``) with a prompt of its k nearest passages, the earlier turns and
    the question, the answer of ``model`` to that prompt, and the passages' sources.

    Without a ``model`` the answer is a stand-in, the first sentence of the passages.
    """
    checkpoint_root(turns.sparkSession)
    rows = turns.withColumn("item_id", F.monotonically_increasing_id()).checkpoint()
    found = R.assemble_context(rows, search.nearest(rows.select("item_id", F.col("question").alias("text")), k))
    said = F.array_join(F.transform("history", lambda h: F.concat(F.coalesce(h["role"], F.lit("")), F.lit(": "), F.coalesce(h["text"], F.lit("")))), "\n")
    question = F.coalesce("question", F.lit(""))
    prompts = rows.join(found, "item_id").withColumn("prompt", F.concat(
        F.lit(DEFAULT_INSTRUCTION + "\n\n"), "context", F.lit("\n\n"), said, F.lit("\nQuestion: "), question, F.lit("\nHelpful Answer:")))
    asked = prompts.withColumn("asked", F.col("prompt") if model else R.render_prompt(F.col("context"), F.col("question")))
    return R.generate(asked, "asked", model or R.first_sentence_model).select("conv_id", "turn", "question", "prompt", "answer", "sources")


def answer_conversation_turns(spark: SparkSession, folder: str, model: Callable[[list[str]], list[str]] | None = None, encoder=None,
                              k: int = 3) -> DataFrame:
    """Answers to all user turns, from the stored passages of the documents."""
    search = PassageSearch(stored_passages(spark, folder, encoder or R.HashingEncoder()))
    return answer_turns(conversation_history(spark, folder), search, model, k)


def build_training_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Training texts written as Parquet and read back."""
    out = out or f"{work_dir(spark, 'training_text')}/texts"
    training_texts(conversations(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def batch_by_length(texts: DataFrame, size: int = 4) -> DataFrame:
    """Batches of ``size`` consecutive rows in (length, conv_id, turn, text) order, from global positions."""
    keyed = texts.select("conv_id", "turn", "text", F.char_length("text").cast("int").alias("length"))
    positioned = with_positions(keyed, ["length", "conv_id", "turn", "text"])
    return positioned.select("conv_id", "turn", "length", F.floor(F.col("pos") / size).cast("bigint").alias("batch_no"))


def batch_training_texts(spark: SparkSession, folder: str, size: int = 4) -> DataFrame:
    return batch_by_length(training_texts(conversations(spark, folder)), size)


# --- the same results as DuckDB SQL, used by the tests -----------------------------------------

CONVERSATION_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM conversations)
SELECT u.conv_id, u.turn, u.text AS question,
  coalesce((SELECT list({'role': p.role, 'text': p.text} ORDER BY p.turn, p.role NULLS FIRST, p.text NULLS FIRST)
            FROM c p WHERE p.conv_id = u.conv_id AND p.turn < u.turn), []) AS history
FROM c u WHERE u.role = 'user'
"""

_TRAINING_SQL = """
WITH c AS (SELECT DISTINCT * FROM conversations),
o AS (SELECT *, lead(role) OVER w AS next_role, lead(text) OVER w AS answer FROM c
      WINDOW w AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST)),
s AS (SELECT conv_id, first(text ORDER BY turn NULLS FIRST, text NULLS FIRST) AS context
      FROM c WHERE role = 'system' GROUP BY conv_id),
t AS (SELECT o.conv_id, o.turn,
        'Use the following pieces of context to answer the question at the end.' || chr(10) || chr(10)
        || coalesce(s.context, '') || chr(10) || chr(10) || '### Question: ' || coalesce(o.text, '')
        || chr(10) || '### Answer: ' || coalesce(o.answer, '') AS text
      FROM o LEFT JOIN s USING (conv_id) WHERE o.role = 'user' AND o.next_role = 'assistant')
"""

BUILD_TRAINING_TEXT_SQL = _TRAINING_SQL + "SELECT conv_id, turn, text FROM t"

BATCH_BY_LENGTH_SQL = _TRAINING_SQL + """
SELECT conv_id, turn, CAST(length(text) AS INTEGER) AS length,
       CAST((row_number() OVER (ORDER BY length(text), conv_id, turn NULLS FIRST, text) - 1) // 4 AS BIGINT) AS batch_no
FROM t
"""
