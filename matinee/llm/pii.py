"""Pseudonymise personal data (PII) with keyed surrogates, using only DataFrame functions."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    flatten,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from matinee.frames import union_all
from matinee.llm.pii_detection import find_personal_data, mention_pattern
from matinee.llm.pii_formats import (
    canonical,
    generate_surrogate,
    interleave,
    format_surrogate,
)
from matinee.llm.tables import store, materialise_result, with_edits
from matinee.operators.joins import join_lookup

MAX_DRAWS = 64


def _attempt_secret(spark: SparkSession, key: str, attempt: int) -> Column:
    """Return the secret for an attempt as a scalar subquery, since a literal would leak into plans and event logs."""
    digest = sha256(f"{attempt} {key}".encode()).hexdigest()
    return spark.sql("VALUES (:digest)", {"digest": digest}).scalar()


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique `surrogate` to each `entity`, which is a `kind` with a `canonical` value.

    A candidate depends only on the key, the entity and the attempt number. It is rejected if it equals a
    real value or an already assigned surrogate; if entities collide, the one that sorts first keeps it.
    The rest are retried, so only they can get different surrogates in different corpora.

    When a format has few unused values, as with `a@b.com` in a large crawl, its surrogates get longer.
    Card numbers, account numbers and IP addresses can't grow, so exhausting them raises `ValueError`.
    """
    pending = store(entities.select("entity", "kind", "canonical").distinct())
    n_pending = pending.count()
    reserved = [pending.select(col("canonical").alias("surrogate"))]
    assigned = []
    for attempt in range(MAX_DRAWS):
        keyed = pending.withColumn(
            "secret", _attempt_secret(entities.sparkSession, key, attempt)
        )
        seeded = keyed.withColumn(
            "seed", sha2(concat("secret", sha2(concat("secret", "entity"), 256)), 256)
        )
        surrogate = generate_surrogate(
            col("kind"), col("canonical"), col("seed"), attempt
        ).alias("surrogate")
        candidates = (
            seeded.select("entity", surrogate)
            .groupBy("surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        assigned.append(
            store(candidates.join(union_all(reserved), "surrogate", "left_anti"))
        )
        n_pending -= assigned[-1].count()
        if not n_pending:
            return union_all(assigned)
        reserved.append(assigned[-1].select("surrogate"))
        pending = store(pending.join(assigned[-1], "entity", "left_anti"))
    raise ValueError(
        f"{n_pending} entities found no free surrogate: their format has too few values left"
    )


def _build_replacements(docs: DataFrame, key: str) -> DataFrame:
    """Return one row per text containing PII, with its replacements in mention order and the detected names and kinds."""
    detections = store(find_personal_data(docs)).withColumn(
        "canonical", canonical(col("kind"), col("value"))
    )
    mention_parts = detections.withColumn("entity", concat_ws(":", "kind", "canonical"))
    with_surrogates = join_lookup(
        mention_parts,
        assign_surrogates(mention_parts.dropna(subset="kind"), key),
        "entity",
        "left",
    )
    replacement = concat_ws(
        "", "lead", format_surrogate(col("kind"), col("value"), col("surrogate"))
    ).alias("written")
    name = when(col("kind").endswith("_name"), col("value")).alias("name")
    part_replacements = with_surrogates.select(
        "row_key", "mention_no", "part_no", "kind", replacement, name
    ).distinct()

    mentions = part_replacements.groupBy("row_key", "mention_no").agg(
        array_join(
            sort_array(collect_list(struct("part_no", "written")))["written"], ""
        ).alias("written"),
        collect_set("name").alias("names"),
        collect_set("kind").alias("kinds"),
    )
    edit = struct(
        sort_array(collect_list(struct("mention_no", "written")))["written"].alias(
            "written"
        ),
        count_if(size("kinds") > 0).alias("n_replaced"),
        *(
            sort_array(array_distinct(flatten(collect_list(column)))).alias(column)
            for column in ("names", "kinds")
        ),
    )
    return mentions.groupBy("row_key").agg(edit.alias("edit"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace names, addresses, numbers and secrets in `text`; add `n_replaced` and `replaced_kinds`.

    Each entity maps to one surrogate across the table regardless of spelling, no two entities share a
    surrogate, and no surrogate equals a detected value. Anyone with `key` can verify a guessed original.

    Null texts and texts without PII are unchanged, and long texts are searched in full.
    All rows are kept, including duplicates and rows with a null id. Other columns pass through; existing
    columns with the same names as the added ones are overwritten. Detected values are written to the shared
    folder and deleted before this returns, except for names, which remain until the application ends.
    """
    docs_with_edits, edit_col = with_edits(
        docs,
        materialise_result(docs.sparkSession, lambda: _build_replacements(docs, key)),
    )
    edit = col(edit_col)
    rewritten = interleave(
        split("text", mention_pattern(edit["names"])), edit["written"]
    )
    return docs_with_edits.withColumns(
        {
            "text": when(edit.isNull(), col("text")).otherwise(rewritten),
            "n_replaced": zeroifnull(edit["n_replaced"]),
            "replaced_kinds": coalesce(edit["kinds"], array()),
        }
    ).drop(edit_col)
