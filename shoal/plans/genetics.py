"""Genetic reports over stored and delivered calls: population differences, typing errors, open work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.convert import to_bigint
from shoal.sources.delivered import normalized_lines


def is_genotype(call: Column) -> Column:
    """Whether a call is exactly two bases, in any letter case."""
    return F.coalesce(call.rlike(r"^[ACGTacgt]{2}\z"), F.lit(False))


def population_fst(calls: DataFrame) -> DataFrame:
    """Pairwise FST (Hudson's estimator) of populations: ``pop_a``, ``pop_b``, ``markers``, ``fst``.

    ``calls`` has ``Pop_name``, ``Marker_id`` and ``Gt``. Markers with exactly two bases count;
    numerators and denominators are summed over the markers that both populations have. Calls
    shrink to counts for each population and marker before populations meet.
    """
    bases = F.explode(F.array(*[F.upper(F.substring("Gt", i, 1)) for i in (1, 2)]))
    copies = (
        calls.where(is_genotype(F.col("Gt"))).select("Pop_name", "Marker_id", bases.alias("base"))
        .groupBy("Pop_name", "Marker_id", "base").agg(F.count("*").alias("copies"))
    )
    markers = copies.groupBy("Marker_id").agg(F.min("base").alias("first"), F.max("base").alias("last"),
                                              F.countDistinct("base").alias("bases")).where("bases = 2")
    shares = copies.join(markers, "Marker_id").groupBy("Pop_name", "Marker_id").agg(
        F.sum("copies").alias("n"),
        (F.sum(F.when(F.col("base") == F.col("first"), F.col("copies")).otherwise(0)) / F.sum("copies")).alias("p"),
    )
    a, b = (shares.select("Marker_id", F.col("Pop_name").alias(f"pop_{s}"), F.col("n").alias(f"n_{s}"),
                          F.col("p").alias(f"p_{s}")) for s in "ab")
    p1, p2, n1, n2 = (F.col(c) for c in ("p_a", "p_b", "n_a", "n_b"))
    between = (p1 - p2) * (p1 - p2) - p1 * (1 - p1) / (n1 - 1) - p2 * (1 - p2) / (n2 - 1)
    total = p1 * (1 - p2) + p2 * (1 - p1)
    sums = a.join(b, "Marker_id").where("pop_a < pop_b").groupBy("pop_a", "pop_b").agg(
        F.count("*").alias("markers"), F.sum(between).alias("between"), F.sum(total).alias("total")
    )
    fst = F.when(F.col("total") != 0, F.round(F.col("between") / F.col("total"), 12))
    return sums.select("pop_a", "pop_b", "markers", fst.alias("fst"))


def _typed_fish(calls: DataFrame, samples: DataFrame) -> DataFrame:
    """Calls of two bases of spawning fish with a population and of feeding fish.

    Columns: ``Sample_id``, ``Marker_id``, ``Gt`` in capitals, ``Pop_name`` and ``season``.
    """
    season = F.lower("Maturity")
    fish = samples.where(season.isin("spawning", "feeding")).select("Sample_id", "Pop_name", season.alias("season"))
    typed = calls.where(is_genotype(F.col("Gt")) & F.col("Marker_id").isNotNull())
    typed = typed.select("Sample_id", "Marker_id", F.upper("Gt").alias("Gt")).join(fish, "Sample_id")
    return typed.where("season = 'feeding' or Pop_name is not null")


def _genotype_likelihoods(typed: DataFrame) -> tuple[list[str], DataFrame]:
    """The stocks by name, and for every genotype of every marker an array over them.

    ``ln`` holds the logarithm of the genotype's probability in each stock, ``ln_without`` the same
    with one fish of that genotype taken out of the stock. Every marker with K letters adds 1/K
    of a copy of each to a stock, so no genotype is impossible.
    """
    stock = F.when(F.col("season") == "spawning", F.col("Pop_name"))
    letters = (
        typed.groupBy("Marker_id", stock.alias("stock"), "Gt").agg(F.count("*").alias("n"))
        .select("Marker_id", "stock", "n", F.explode(F.array(*[F.substring("Gt", i, 1) for i in (1, 2)])).alias("letter"))
    )
    kinds = letters.groupBy("Marker_id").agg(F.countDistinct("letter").alias("kinds"))
    copies = letters.where("stock is not null").groupBy("stock", "Marker_id", "letter").agg(F.sum("n").alias("n"))
    known = copies.groupBy("stock", "Marker_id").agg(
        F.map_from_entries(F.collect_list(F.struct("letter", "n"))).alias("copies"), F.sum("n").alias("all")
    )
    by_marker = known.groupBy("Marker_id").agg(
        F.map_from_entries(F.collect_list(F.struct("stock", F.struct("copies", "all")))).alias("stocks")
    )
    # one name for each stock
    stocks = [r["stock"] for r in known.select("stock").distinct().orderBy("stock").collect()]
    first, second = (F.substring("Gt", i, 1) for i in (1, 2))
    same = first == second

    def probability(name: str, without: bool) -> Column:
        own = F.try_element_at("stocks", F.lit(name))
        taken = F.when(same, 2).otherwise(1) if without else F.lit(0)

        def share(letter: Column) -> Column:
            copies_there = F.coalesce(F.try_element_at(own["copies"], letter), F.lit(0)) - taken
            return (copies_there + 1 / F.col("kinds")) / (F.coalesce(own["all"], F.lit(0)) - (2 if without else 0) + 1)

        return F.log(F.when(same, 1).otherwise(2) * share(first) * share(second))

    asked = typed.select("Marker_id", "Gt").distinct().join(kinds, "Marker_id").join(by_marker, "Marker_id", "left")
    arrays = [
        F.array(*[probability(name, without) for name in stocks]).cast("array<double>").alias(column)
        for column, without in (("ln", False), ("ln_without", True))
    ]
    return stocks, asked.select("Marker_id", "Gt", *arrays)


def _most_likely(sums: Column, stocks: list[str]) -> tuple[Column, Column]:
    """The stock with the highest sum, and that sum; equal ones (to nine decimals) go to the first by name."""
    rounded = F.transform(sums, lambda x: F.round(x, 9))
    place = F.array_position(rounded, F.array_max(rounded)).cast("int") - 1
    names = F.array(*map(F.lit, stocks)).cast("array<string>")
    return F.get(names, place), F.get(sums, place)


def feeding_likelihoods(calls: DataFrame, samples: DataFrame) -> tuple[list[str], DataFrame]:
    """The spawning stocks by name, and each feeding fish that has a call of two bases.

    Fish have ``Sample_id``, ``Pop_name``, ``markers`` and ``sums``, the logarithm of the genotype's
    likelihood in every stock. Likelihoods are computed once for each marker and genotype, then
    looked up for the fish.
    """
    typed = _typed_fish(calls, samples)
    stocks, likely = _genotype_likelihoods(typed)
    sums = F.array(*[F.sum(F.col("ln")[i]) for i in range(len(stocks))]).cast("array<double>")
    fish = typed.where("season = 'feeding'").join(likely, ["Marker_id", "Gt"]).groupBy("Sample_id", "Pop_name")
    return stocks, fish.agg(F.count("*").alias("markers"), sums.alias("sums"))


def stock_assignment(calls: DataFrame, samples: DataFrame) -> DataFrame:
    """The spawning stock whose letter frequencies make each feeding fish's genotype most likely.

    Returns ``Sample_id``, ``caught_pop``, ``markers``, ``assigned_pop`` and
    ``log_likelihood`` for each feeding fish with a call of two bases. Without spawning fish
    the last two columns are null.
    """
    stocks, fish = feeding_likelihoods(calls, samples)
    assigned, highest = _most_likely(F.col("sums"), stocks)
    return fish.select(
        "Sample_id", F.col("Pop_name").alias("caught_pop"), "markers", assigned.alias("assigned_pop"), highest.alias("log_likelihood")
    )


def assignment_accuracy(calls: DataFrame, samples: DataFrame) -> DataFrame:
    """Where spawning fish are assigned when their own calls don't speak for their stock.

    Returns ``home_pop``, ``assigned_pop`` and ``samples`` for every pair of stocks that occurs. A
    fish is assigned as ``stock_assignment`` does it, after its calls are taken out of its own
    stock's letter counts; a stock without another fish remains a candidate.
    """
    typed = _typed_fish(calls, samples)
    stocks, likely = _genotype_likelihoods(typed)
    own = [F.when(F.col("Pop_name") == name, F.col("ln_without")[i]).otherwise(F.col("ln")[i]) for i, name in enumerate(stocks)]
    sums = F.array(*map(F.sum, own)).cast("array<double>")
    fish = typed.where("season = 'spawning'").join(likely, ["Marker_id", "Gt"]).groupBy("Sample_id", "Pop_name")
    assigned, _ = _most_likely(F.col("sums"), stocks)
    return (
        fish.agg(sums.alias("sums")).groupBy(F.col("Pop_name").alias("home_pop"), assigned.alias("assigned_pop"))
        .agg(F.count("*").alias("samples"))
    )


def fish_records(
    calls: DataFrame, species: DataFrame, samples: DataFrame, catch: DataFrame, specimens: DataFrame
) -> DataFrame:
    """One row for each stored fish with its species, catch record, specimens and number of genotypes.

    Specimens, by rising ``Specimen_id``, are those whose ``Sample_id`` equals the fish's exactly; copies of one
    count once. What is missing is null, an empty list or 0; no fish is lost or repeated.
    """
    fields = ["Specimen_id", "Sample_type", "Box", "Plate_id", "Well"]
    kept = specimens.dropDuplicates(["Specimen_id"]).groupBy("Sample_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("specimens"))
    typed = calls.where(is_genotype(F.col("Gt")) & F.col("Marker_id").isNotNull()).groupBy("Sample_id").agg(F.count("*").alias("genotypes"))
    caught = catch.select("Sample_id", "Date_time_collect", "Latitute", "Longitute", "Age", "Weight", "Length", "Sex")
    fish = samples.where("Sample_id is not null").select("Sample_id", "Short_sid", "Pop_name", "Maturity", "Species_id_code")
    found = fish.join(species.select("Species_id_code", "Species_latin"), "Species_id_code", "left")
    for part in (caught, kept, typed):
        found = found.join(part, "Sample_id", "left")
    none = F.array().cast(dict(kept.dtypes)["specimens"])
    return found.select(
        "Sample_id", "Short_sid", "Pop_name", "Maturity", "Species_latin", *caught.columns[1:],
        F.coalesce("specimens", none).alias("specimens"), F.coalesce("genotypes", F.lit(0)).alias("genotypes"),
    )


def control_error_rates(delivered: DataFrame, control: str) -> DataFrame:
    """Each file's calls of the ``control`` fish against the call most of its runs agree on.

    Every delivered line counts, stored or not. Codes 0, 1 and 2 are calls. A probeset
    whose most frequent codes tie has no consensus and is not compared.
    """
    code = to_bigint(F.col("Genotype"))
    is_call = F.col("Probeset_ID").isNotNull() & code.isin(0, 1, 2)
    lines = normalized_lines(delivered.where(F.col("Sample_ID") == control), ["Probeset_ID", "Genotype"]).select(
        "file_name", "Probeset_ID", F.when(is_call, code).alias("code")
    )
    votes = lines.where("code is not null").groupBy("Probeset_ID", "code").agg(F.count("*").alias("n"))
    ranked = votes.groupBy("Probeset_ID").agg(F.sort_array(F.collect_list(F.struct("n", "code")), asc=False).alias("v"))
    clear = ~F.col("v")[0]["n"].eqNullSafe(F.get("v", F.lit(1))["n"])
    consensus = ranked.where(clear).select("Probeset_ID", F.col("v")[0]["code"].alias("agreed"))
    compared = F.col("code").isNotNull() & F.col("agreed").isNotNull()
    return (
        lines.join(consensus, "Probeset_ID", "left").groupBy("file_name")
        .agg(F.count("code").alias("calls"), F.count_if(compared).alias("compared"),
             F.count_if(compared & (F.col("code") != F.col("agreed"))).alias("discordant"))
        .withColumn("error_rate", F.when(F.col("compared") > 0, F.col("discordant") / F.col("compared")))
    )


def genotyping_backlog(
    calls: DataFrame, samples: DataFrame, wide: DataFrame, specimens: DataFrame, metadata: list[str]
) -> DataFrame:
    """Fish without a genotype in ``calls`` or the lab matrix ``wide``, with their stored specimens.

    ``wide`` has fish ids in ``ind``; ``metadata`` names its columns that hold no calls. A
    fish without a specimen keeps one row.
    """
    markers = [c for c in wide.columns if c != "ind" and c not in metadata]
    in_lab = wide.where(F.exists(F.array(*[F.col(f"`{c}`") for c in markers]), is_genotype))
    typed = calls.where(is_genotype(F.col("Gt"))).select("Sample_id").union(in_lab.select("ind"))
    fish = samples.where("Sample_id is not null").select("Sample_id", "Short_sid", "Pop_name")
    columns = ["Sample_id", "Specimen_id", "Box", "Plate_id", "Well", "Sample_type"]
    kept = specimens.select(*columns).dropDuplicates(["Specimen_id"])
    return fish.join(typed, "Sample_id", "left_anti").join(kept, "Sample_id", "left").select(
        "Sample_id", "Short_sid", "Pop_name", *columns[1:]
    )
