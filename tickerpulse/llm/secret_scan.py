"""Finding secrets, and telling copied examples from somebody's own live credentials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.sources.store import TableStore

#: Kinds of candidate in the order that breaks ties: pattern, group with the secret itself, its least length.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "opaque": (r"[A-Za-z0-9+/_-]{24,}", 0, 24),
}
#: Kinds that count whatever the corpus says; the others only as one owner's live-looking secret.
CERTAIN = ("assign", "access", "hex")


def _pieces(text: Column, pattern: str) -> Column:
    """The matches of ``pattern``, each with the length of the text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    return F.when(F.size(found) > 0, F.arrays_zip(found.alias("match"), gaps.alias("gap")))


def candidates(docs: DataFrame, owner_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per candidate secret: ``doc_id``, ``owner``, ``kind``, ``start``, ``end``, ``value``.

    Offsets are code points, the end exclusive. Matches of one kind never overlap.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(owner_col).alias("owner"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kinds = F.array(*[F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), _pieces(F.col("text"), pattern).alias("pieces"))
                      for rank, (kind, (pattern, _, _)) in enumerate(KINDS.items())])
    rows = (texts.select("doc_id", "owner", F.xxhash64("text").alias("text_hash"), F.explode(kinds).alias("k"))
            .where(F.col("k.pieces").isNotNull())
            .select("doc_id", "owner", "text_hash", "k.rank", "k.kind", F.posexplode("k.pieces").alias("pos", "piece"))
            .where(F.col("piece.match").isNotNull())
            .dropDuplicates(["doc_id", "text_hash", "rank", "pos"]))
    in_order = Window.partitionBy("doc_id", "text_hash", "rank").orderBy("pos")
    end = F.sum(F.col("piece.gap") + F.char_length("piece.match")).over(in_order)
    value = F.when(F.col("kind") == "assign", F.regexp_extract("piece.match", KINDS["assign"][0], KINDS["assign"][1])
                   ).otherwise(F.col("piece.match"))
    least = F.element_at(F.create_map(*[F.lit(x) for k, (_, _, n) in KINDS.items() for x in (k, n)]), F.col("kind"))
    return (rows.withColumn("end", end).withColumn("value", value)
            .where(F.char_length("value") >= least)
            .select("doc_id", "owner", "rank", "kind", (F.col("end") - F.char_length("piece.match")).alias("start"),
                    "end", "value"))


def looks_random(value: Column) -> Column:
    """Digits and letters, with ten different characters or more: unlike words, paths and fillers."""
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(value, ""))) >= 10)


def scan_secrets(docs: DataFrame, owner_col: str = "source", id_col: str = "doc_id",
                 text_col: str = "text", copied_owners: int = 3, copied_repos: int = 50) -> DataFrame:
    """The secrets of each document, judged by who else in the corpus has them.

    Each candidate value is hashed, and the distinct documents (the repositories) and owners
    that hold it are counted over the whole corpus. A value that ``copied_owners`` owners or
    more hold is an example that people copy, and so is one in ``copied_repos`` documents or
    more, whoever owns them: a site's page template repeats its keys on every page. Any other
    that a single owner holds and that looks random is taken for a live credential. Passwords after a keyword, access keys and long
    hexadecimal keys are reported either way; other long opaque strings only if live.

    Returns one row per secret: ``doc_id``, ``rank``, ``kind``, ``start``, ``end`` (code points,
    end exclusive), ``value_hash``, ``n_repos``, ``n_owners`` and ``verdict`` (``live``,
    ``copied`` or ``unclear``). An opaque string that overlaps another secret is left out. Null
    and empty texts have no secrets; rows without an id are one document, as are rows that share
    one; rows without an owner share the owner ``unknown``.
    """
    found = candidates(docs, owner_col, id_col, text_col)
    found = TableStore(docs.sparkSession).save(
        found.select("doc_id", F.coalesce(F.col("owner").cast("string"), F.lit("unknown")).alias("owner"), "rank",
                     "kind", "start", "end", F.sha2("value", 256).alias("value_hash"),
                     looks_random(F.col("value")).alias("random")).distinct(), "secret_candidates")
    spread = (found.groupBy("value_hash", "owner", "doc_id").agg(F.count("*").alias("n"))
              .groupBy("value_hash", "owner").agg(F.count("*").alias("n"))
              .groupBy("value_hash").agg(F.sum("n").alias("n_repos"), F.count("*").alias("n_owners")))
    verdict = (F.when((F.col("n_owners") >= copied_owners) | (F.col("n_repos") >= copied_repos), "copied")
               .when((F.col("n_owners") == 1) & F.col("random"), "live").otherwise("unclear"))
    certain = F.col("kind").isin(*CERTAIN)
    by_start = Window.partitionBy("doc_id").orderBy("start", "rank", "end")
    reached = F.max(F.when(certain, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min(F.when(certain, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    clear = ((F.coalesce(reached, F.lit(0)) <= F.col("start"))
             & (F.coalesce(following, F.col("end")) >= F.col("end")))
    return (found.join(spread, "value_hash").withColumn("verdict", verdict).withColumn("clear", clear)
            .where(certain | (F.col("clear") & (F.col("verdict") == "live")))
            .select("doc_id", "rank", "kind", "start", "end", "value_hash", "n_repos", "n_owners", "verdict"))
