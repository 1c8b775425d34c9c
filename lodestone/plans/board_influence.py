"""The influence of people and companies in the network of shared boards.

People and companies are linked by board seats. A node's score is the share of time that an endless
random walk spends there, which follows a link with probability 0.85 and else moves to any node.

Only the scores of companies, of which there are few, are worked out step by step: each step passes them
on to the people on their boards and back. The links stay where they are, grouped by person. A network
without directions lets each step build on the last two (Chebyshev's method), which takes about half as
many steps as repeating plain ones. The steps end when the scores are proven to be right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions.columns import strip_space
from lodestone.session import pinned
from lodestone.sources.tables import scan_table

FOLLOW = 0.85
TOLERANCE = 1e-6  # relative error of every score at most


def board_links(seats: DataFrame) -> DataFrame:
    """(person, company), once for each person on a company's board. People are told apart by name,
    ignoring case and outer white space; seats without a name don't count."""
    return seats.select(F.lower(strip_space("contact")).alias("person"), F.col("asx_code").alias("company")).where("person <> ''").distinct()


def board_influence(seats: DataFrame, follow: float = FOLLOW, tolerance: float = TOLERANCE) -> DataFrame:
    """(kind, name, links, score) of every person and company with a seat; scores sum to 1."""
    links = board_links(seats)
    boards = links.groupBy("company").agg(F.count(F.lit(1)).alias("links"))
    # A person has one link here for each listed company at most.
    of_person = Window.partitionBy("person")
    links = pinned(links.repartition("person").withColumn("boards", F.count(F.lit(1)).over(of_person)))
    total, people = links.agg(F.count(F.lit(1)), F.coalesce(F.sum(1 / F.col("boards")), F.lit(0.0))).first()
    companies = pinned(boards.withColumn("now", F.col("links") / F.lit(float(max(total, 1)))).withColumn("before", F.lit(0.0)))
    jump = (1 - follow) / max(round(people) + companies.count(), 1)

    def reached(scores: DataFrame) -> DataFrame:
        """Each link with the score of its person, given the companies' scores."""
        passed = links.join(scores, "company")
        return passed.withColumn("score", jump + follow * F.sum(F.col("now") / F.col("links")).over(of_person))

    # A step shrinks errors at least by `most`; the weights are those of Chebyshev's method for [0, most].
    most = follow**2
    spread, weight = most / (2 - most), 1.0
    error = 1.0 if total else 0.0
    while error > tolerance:
        stepped = reached(companies).groupBy("company").agg(
            F.first("links").alias("links"), F.first("now").alias("now"), F.first("before").alias("before"),
            (jump + follow * F.sum(F.col("score") / F.col("boards"))).alias("stepped"),
        )
        ahead = 2 / (2 - most) * (F.col("stepped") - F.col("now")) + F.col("now")
        stepped = pinned(stepped.withColumn("next", weight * (ahead - F.col("before")) + F.col("before")))
        # How far a step still moves the scores bounds how far they are from the end.
        moved, least = stepped.agg(F.max(F.abs(F.col("stepped") - F.col("now")) / F.col("links")), F.min(F.col("stepped") / F.col("links"))).first()
        error = moved / (1 - most) / least
        weight = 1 / (1 - spread**2 * (0.5 if weight == 1.0 else weight / 4))
        companies = stepped.select("company", "links", F.col("next").alias("now"), F.col("now").alias("before"))

    persons = reached(companies).groupBy(F.col("person").alias("name")).agg(F.first("boards").alias("links"), F.first("score").alias("score"))
    return persons.select(F.lit("person").alias("kind"), "name", "links", "score").unionByName(
        companies.select(F.lit("company").alias("kind"), F.col("company").alias("name"), "links", F.col("now").alias("score"))
    )


def board_influence_job(spark: SparkSession, root: str) -> DataFrame:
    return board_influence(scan_table(spark, root, "directors"))
