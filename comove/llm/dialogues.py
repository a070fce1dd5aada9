"""Multi-party dialogues, told from the perspective of each speaker.

For every speaker of a conversation, the dialogue is written with that speaker
as the assistant and everyone else as a named user, and only the assistant's
words are to be learned. Each turn is a row of its own, so a conversation may
have any number of turns; joining the rows of a perspective in the order of
``turn`` gives its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Roles that give instructions and don't take part.
INSTRUCTIONS = ("system",)


def _plain(role: Column) -> Column:
    """A role as it can stand in a header: white space and marks are one ``_``. A null or blank role is ``unknown``."""
    return F.coalesce(F.nullif(F.regexp_replace(F.trim(role), r"[\s<|>#]+", "_"), F.lit("")), F.lit("unknown"))


def _speakers(turns: DataFrame) -> DataFrame:
    """``conv_id, speaker, name`` of everyone who takes part: speakers are their roles as given.

    Roles that look the same in a header are numbered: the first in their order
    keeps the name, the next ones get ``#2``, ``#3`` and so on. No role brings
    a ``#`` of its own, so names are distinct.
    """
    given = turns.where(~_instructs("speaker")).select("conv_id", "speaker").distinct().withColumn("plain", _plain(F.col("speaker")))
    alike = Window.partitionBy("conv_id", "plain").orderBy((F.col("speaker") != F.col("plain")).asc_nulls_last(), "speaker")
    place = F.row_number().over(alike)
    return given.select("conv_id", "speaker", F.when(place == 1, F.col("plain")).otherwise(F.concat("plain", F.lit("#"), place)).alias("name"))


def _instructs(role: str) -> Column:
    return F.coalesce(F.trim(role).isin(*INSTRUCTIONS), F.lit(False))


def perspectives(turns: DataFrame) -> DataFrame:
    """Every turn, once for each speaker of its conversation.

    Takes ``conv_id, turn, role, text`` and returns ``conv_id, perspective, turn,
    role, name, rendered, learn_from, learn_to``: from which character of
    ``rendered``, from 0, up to which one the words are learned, both 0 for
    turns of others. The end mark is learned too, so that a model stops.

    A speaker is a role exactly as given, and every speaker of a conversation has
    a name of its own. A null text is empty, the null role is a speaker, and null turns
    are kept with a null number. Rows that repeat a turn are kept, each as a
    turn. A conversation with only instructions has no speaker and gives no
    rows; nor do conversations with a null id. Other columns are not used.
    """
    own = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.col("role").alias("speaker"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    speakers = _speakers(own)
    named = speakers.select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("_speaker"), "name")
    same = (F.col("conv_id") == F.col("_conv")) & F.col("speaker").eqNullSafe(F.col("_speaker"))
    own = own.join(named, same, "left").withColumn("name", F.coalesce("name", F.trim("speaker")))
    role = (F.when(F.col("name") == F.col("perspective"), F.lit("assistant"))
            .when(_instructs("speaker"), F.col("name")).otherwise(F.lit("user")))
    shown = F.when(role == "user", F.concat(F.lit("user name="), "name")).otherwise(role)
    head = F.concat(F.lit("<|"), shown, F.lit("|>\n"))
    # Marks in a turn's own words can't open or close a turn.
    words = F.concat(F.regexp_replace("text", r"<\|", "< |"), F.lit("<|end|>\n"))
    learned = role == "assistant"
    return own.join(speakers.select("conv_id", F.col("name").alias("perspective")), "conv_id").select(
        "conv_id", "perspective", "turn", role.alias("role"), "name", F.concat(head, words).alias("rendered"),
        F.when(learned, F.length(head)).otherwise(0).alias("learn_from"),
        F.when(learned, F.length(head) + F.length(words) - 1).otherwise(0).alias("learn_to"),
    )
