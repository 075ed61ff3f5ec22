"""Formatting of the best branch of each reply tree as one conversation.

Messages name the message they reply to. Jumps of 1, 2, 4, ... replies are
built by joining the table of jumps with itself, so that a branch of any length takes a
number of joins that grows with the logarithm of its length. The same jumps give each
message the score of its whole branch, and later the messages of the chosen
branches alone.

Format: ``<turn role>``, a line end, the text and ``</turn>`` with a line end per
message. Inside roles and texts, a backslash and the two marks' beginnings are
escaped, so a text can't pose as a turn and is read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesprep.session import materialize, new_work_folder

OPEN, CLOSE = "<turn", "</turn>\n"
#: Escapes in the order of writing; reading takes them in reverse.
ESCAPES = [("\\", "\\s"), ("</turn", "\\c"), (OPEN, "\\o")]
ROLE_ESCAPES = [*ESCAPES, ("\n", "\\n"), (">", "\\g")]


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _unescaped(text: Column, escapes: list[tuple[str, str]]) -> Column:
    return _replaced(text, [(new, old) for old, new in reversed(escapes)])


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each tree's best root-to-leaf branches: ``tree, branch, depth, id``.

    ``messages`` has ``id`` (unique), ``parent`` (null or unknown for a root), ``tree`` and
    ``score`` (null: 0). A branch is named by its leaf and ranked by the sum of its scores; of equal ones
    the one with the greatest leaf id wins. Messages whose replies form a circle have no root and are left out.
    """
    spark, folder = messages.sparkSession, new_work_folder(messages.sparkSession, "branches")
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    nodes = messages.select("tree", "id", "parent", score.alias("score")).where("id is not null")
    known = nodes.select(F.col("id").alias("parent"), F.lit(True).alias("_known"))
    nodes = nodes.join(known, "parent", "left").withColumn("parent", F.when(F.col("_known"), F.col("parent")))
    jumps = nodes.select("tree", "id", F.col("parent").alias("to"), "score", F.lit(1).cast("long").alias("depth"))
    levels = [materialize(jumps, f"{folder}/jumps-0")]
    size, ended = levels[0].count(), levels[0].where("to is null")
    while (1 << len(levels)) <= 2 * size and levels[-1].where("to is not null").limit(1).count():
        going = levels[-1].where("to is not null")  # those that reached the root join no further
        above = going.unionByName(ended).select(
            F.col("id").alias("to"), F.col("to").alias("_to"), F.col("score").alias("_score"), F.col("depth").alias("_depth")
        )
        farther = going.join(above, "to").select(
            "tree", "id", F.col("_to").alias("to"), (F.col("score") + F.col("_score")).alias("score"), (F.col("depth") + F.col("_depth")).alias("depth")
        )
        levels.append(materialize(farther, f"{folder}/jumps-{len(levels)}"))
        every = [f"{folder}/jumps-{n}" for n in range(len(levels))]
        ended = spark.read.schema(levels[0].schema).parquet(*every).where("to is null")
    answered = levels[0].where("to is not null").select(F.col("to").alias("id")).distinct()
    leaves = ended.join(answered, "id", "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("id"))
    chosen = leaves.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= branches)
    found = materialize(chosen.select("tree", F.col("id").alias("branch"), "depth", "id"), f"{folder}/found-{len(levels)}")
    paths, schema = [f"{folder}/found-{len(levels)}"], found.schema
    for level in range(len(levels) - 2, -1, -1):
        step = levels[level].where("to is not null").select("id", "to")
        above = found.join(step, "id").select("tree", "branch", (F.col("depth") - (1 << level)).alias("depth"), F.col("to").alias("id"))
        paths.append(f"{folder}/found-{level}")
        above.write.parquet(paths[-1])  # so that each level joins once, however many follow
        found = spark.read.schema(schema).parquet(*paths)
    return found


def format_branches(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One conversation per chosen branch: ``tree, branch, formatted, loss_spans``.

    ``messages`` has ``role`` and ``text`` besides the columns that
    ``best_branches`` reads; null roles and texts are empty. ``loss_spans`` holds start and length, in
    characters of ``formatted``, of the texts of the role to learn from. An empty table gives no rows.
    """
    role = _replaced(F.coalesce("role", F.lit("")), ROLE_ESCAPES)
    text = _replaced(F.coalesce("text", F.lit("")), ESCAPES)
    parts = messages.select("id", F.concat(F.lit(f"{OPEN} "), role, F.lit(">\n")).alias("head"), text.alias("body"), (F.col("role") == learn_from).alias("learn"))
    turns = best_branches(messages, branches).join(parts, "id")
    order = Window.partitionBy("tree", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("head") + F.length("body") + len(CLOSE)).over(order)
    span = F.struct((end - len(CLOSE) - F.length("body")).alias("start"), F.length("body").cast("long").alias("length"))
    turns = turns.withColumn("span", F.when(F.col("learn"), span)).withColumn("turn", F.concat("head", "body", F.lit(CLOSE)))
    grouped = turns.groupBy("tree", "branch").agg(F.array_sort(F.collect_list(F.struct("depth", "turn", "span"))).alias("turns"))
    return grouped.select(
        "tree",
        "branch",
        F.array_join(F.col("turns.turn"), "").alias("formatted"),
        F.array_compact(F.col("turns.span")).alias("loss_spans"),
    )


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted conversation, as an array of ``struct(role, text)``."""
    turns = F.split(F.col(formatted), CLOSE)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, ">\n", 1)
        text = F.substring(part, F.length(role) + 3, F.length(part))
        bare = F.substring(role, F.lit(len(OPEN) + 2), F.length(role))
        return F.struct(_unescaped(bare, ROLE_ESCAPES).alias("role"), _unescaped(text, ESCAPES).alias("text"))

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), turn)


def read_loss_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask, as it was before formatting."""
    texts = F.transform(F.col(spans), lambda s: F.substring(F.col(formatted), s["start"].cast("int") + 1, s["length"].cast("int")))
    return F.array_join(F.transform(texts, lambda text: _unescaped(text, ESCAPES)), "")


def reply_chains(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id, turn, role, text``), each a reply to the one before.

    Rows of equal turns follow one another by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.withColumn("_place", F.row_number().over(order))
    return numbered.select(
        F.col("conv_id").alias("tree"),
        F.struct("conv_id", "_place").alias("id"),
        F.when(F.col("_place") > 1, F.struct("conv_id", (F.col("_place") - 1).alias("_place"))).alias("parent"),
        F.lit(0.0).alias("score"),
        "role",
        "text",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats plain conversations and sums up what is read back from each.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line end, text, line end per turn),
    ``loss_chars, loss_sha256`` (of the text under the loss mask) and ``formatted_chars``.
    """
    found = format_branches(reply_chains(turns)).withColumn("_turns", read_turns()).withColumn("_loss", read_loss_text())
    said = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        F.col("tree").alias("conv_id"),
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
