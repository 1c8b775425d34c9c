"""Document fingerprints from closed syncmers.

A text is a row of pieces: words, of which every four characters make a piece, and each character of
scripts that don't separate words. Of all runs of five pieces, those are chosen whose smallest inner
pair of neighbouring pieces (by hash) is the first or the last. Whether a run is chosen depends on the
run alone. So a passage that two texts share has the same chosen runs in both, wherever it stands and
whatever surrounds it; choosing each n-th run would lose the match after one inserted word.

A fingerprint keeps every chosen run with its place. So a passage that two long texts share can be
found, and where it stands in both: its runs are equally far apart in the two texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_PIECES = 5
# Scripts that don't separate words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
# Looking up a character's script is slow, and none of these scripts has characters below U+0E00, so those
# are taken first. What is neither in a word nor white space is a character of these scripts.
PIECE = rf"[\x21-\u0DFF[^\x09-\x0D\x20-\u0DFF{UNSPACED}]]{{1,4}}|[^\x20\x09-\x0D]"


def _piece_hashes(text: Column) -> Column:
    """Hashes of the pieces of a text; white space gives none."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0)), lambda w: F.xxhash64(w))


def _chosen(hashes: Column, pairs: Column) -> Column:
    """Places of the chosen runs. `pairs` holds the hash of pieces i and i + 1 at place i."""
    def outermost(i: Column) -> Column:
        return F.least(F.get(pairs, i), F.get(pairs, i + 3)) <= F.least(F.get(pairs, i + 1), F.get(pairs, i + 2))

    runs = F.slice(F.sequence(F.lit(0), F.size(hashes)), 1, F.greatest(F.size(hashes) - RUN_PIECES + 1, F.lit(0)))
    return F.filter(runs, outermost)


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the column `name`: the fingerprint of the whole column `text`, a struct of the `codes` of
    all chosen runs, in the order of the text, and their `places`, counted in pieces from 0. A text
    without a chosen run has one code for all its pieces; one without pieces, or null, has none. Equal
    texts have equal fingerprints, so repeated rows do too. Other columns pass through whatever their names."""
    work = f"_{name}_of_{'_'.join(docs.columns)}"  # longer than any column name, so it clashes with none
    parts = [f"{work}_{part}" for part in ("hashes", "pairs", "places")]
    hashes, pairs, places = (F.col(f"`{part}`") for part in parts)
    pair = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
    codes = F.transform(places, lambda i: F.xxhash64(F.get(pairs, i), F.get(pairs, i + 2), F.get(hashes, i + 4)))
    whole = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
    first = F.transform(whole, lambda c, i: i)
    chosen = F.size(places) > 0
    return (
        docs.withColumn(parts[0], _piece_hashes(F.col(text)))
        .withColumn(parts[1], pair)
        .withColumn(parts[2], _chosen(hashes, pairs))
        .withColumn(name, F.struct(F.when(chosen, codes).otherwise(whole).alias("codes"), F.when(chosen, places).otherwise(first).alias("places")))
        .drop(*parts)
    )


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as text: the code of every run in hexadecimal digits, `@` and its place."""
    runs = F.zip_with(fingerprint["codes"], fingerprint["places"], lambda code, place: F.concat(F.hex(code), F.lit("@"), place))
    return F.array_join(runs, " ")


def likeness(a: Column, b: Column) -> Column:
    """The share, from 0 to 1, of different chosen runs of two texts that both have. Two texts without
    pieces are alike."""
    every = F.size(F.array_union(a["codes"], b["codes"]))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a["codes"], b["codes"])) / every)


def shared_passages(a: DataFrame, b: DataFrame, least: int = 3) -> DataFrame:
    """Passages that texts of `a` share with texts of `b`, both (id, print).

    One row for each pair of texts and distance between the places of equal runs, if at least `least`
    runs have it: id_a, id_b, start_a, start_b (places of the first run), n_pieces (from there to the
    end of the last run) and n_runs. An edit that adds or drops pieces begins a new passage."""
    def runs(texts: DataFrame, side: str) -> DataFrame:
        zipped = F.explode(F.arrays_zip("print.codes", "print.places")).alias("run")
        return texts.select(F.col("id").alias(f"id_{side}"), zipped).select(f"id_{side}", F.col("run.codes").alias("code"), F.col("run.places").alias(f"place_{side}"))

    start, end = F.min("place_a"), F.max("place_a")
    return (
        runs(a, "a").join(runs(b, "b"), "code").groupBy("id_a", "id_b", (F.col("place_b") - F.col("place_a")).alias("distance"))
        .agg(start.alias("start_a"), (end - start + RUN_PIECES).alias("n_pieces"), F.count(F.lit(1)).alias("n_runs")).where(F.col("n_runs") >= least)
        .select("id_a", "id_b", "start_a", (F.col("start_a") + F.col("distance")).alias("start_b"), "n_pieces", "n_runs")
    )
