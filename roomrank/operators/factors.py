"""Biased matrix-factorisation models: merge, score, train and recommend.

A factor model is two tables, users ``(srch_id, factors, bias)`` and items
``(prop_id, factors, bias)``, plus the global mean ``mu``. A prediction is
``mu + Bu + Bi + Pu.Qi`` with missing parts counted as 0.

Scale notes:

* The item table is the hotel catalogue. Joins with it are broadcast only
  after its row count is checked against a limit; above the limit they fall
  back to shuffled joins.
* Recommendation scores every (user, unseen item) pair of the requested
  users. Users are replicated over item blocks and joined on the block id,
  so each task scores one user batch against one item block; the top k per
  user is kept inside each task (``WindowGroupLimit``) before the final
  per-user ranking, so only k rows per user and block are shuffled.
* In a catalogue of several blocks, items are sorted by how high they can
  score. Users first meet the top block; after that only blocks that can
  still hold one of their k best.
* A user's seen set is a subset of the catalogue, so it is bounded by the
  same size check as the broadcast item table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roomrank import schema as S
from roomrank.functions.columns import factor_score
from roomrank.operators.stats import average_vectors

# Broadcast limits by row width: narrow tables (ids with a bias or a flag,
# about 20 bytes a row) up to 2,000,000 rows; factor tables (ten doubles and
# a bias, about 100 bytes a row) up to 500,000 rows, about 50 MB either way.
BROADCAST_ROWS = 2_000_000
FACTOR_BROADCAST_ROWS = 500_000
# Items and users that one task scores against each other, and the scores it
# holds at a time (8 bytes each).
ITEM_BLOCK_ROWS = 50_000
USER_BLOCK_ROWS = 5_000
SCORES_AT_A_TIME = 2_000_000
# Pairs that one task forms when all items are sent to it.
PAIRS_PER_TASK = 20_000_000


# Penalties of the latent factors to choose from.
PENALTIES = (0.05, 1.0)


@dataclass
class FactorModel:
    users: DataFrame  # srch_id, factors, bias
    items: DataFrame  # prop_id, factors, bias
    mu: float
    rank: int | None = None  # longest factor array, when known
    item_count: int | None = None  # rows of the item table, once counted

    def score(self, pu, bu, qi, bi):
        return factor_score(self.mu, pu, bu, qi, bi, self.rank)


def average_factor_model(user_parts: DataFrame, item_parts: DataFrame, mu: float = S.FACTOR_MU) -> FactorModel:
    """Merge per-trainer factor rows into one model by element-wise means."""
    length = max(
        int(user_parts.agg(F.max(F.size("factors"))).first()[0] or 0),
        int(item_parts.agg(F.max(F.size("factors"))).first()[0] or 0),
    )
    users = average_vectors(user_parts, "srch_id", length=length)
    items = average_vectors(item_parts, "prop_id", length=length)
    return FactorModel(users, items, mu, length)


def catalogue_size(model: FactorModel) -> int:
    """Row count of the model's item table, counted once per model."""
    if model.item_count is None:
        model.item_count = model.items.count()
    return model.item_count


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only when the row count is within ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df


def predict_ratings(pairs: DataFrame, model: FactorModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score (srch_id, prop_id) rows; unknown users or items keep their row."""
    users = model.users.select(
        "srch_id", F.col("factors").alias("Pu"), F.col("bias").alias("Bu")
    )
    items = model.items.select("prop_id", F.col("factors").alias("Qi"), F.col("bias").alias("Bi"))
    items = F.broadcast(items) if catalogue_size(model) <= FACTOR_BROADCAST_ROWS else items
    joined = pairs.join(users, "srch_id", "left").join(items, "prop_id", "left")
    return joined.withColumn("predicted", model.score(F.col("Pu"), F.col("Bu"), F.col("Qi"), F.col("Bi")))


def seen_sets(impressions: DataFrame, users: DataFrame, with_null: bool = False) -> DataFrame:
    """Per requested user, the set of hotels seen in the log.

    ``users`` holds distinct srch_id. The log is first reduced to the
    requested users with a semi join (broadcast when the user list passes
    the size check), then to distinct (user, hotel) pairs, which is a
    partial aggregation, before the set is built.
    """
    wanted = maybe_broadcast(users.select("srch_id").distinct())
    rows = impressions.select("srch_id", "prop_id").join(wanted, "srch_id", "left_semi")
    pairs = rows.groupBy("srch_id", "prop_id").agg(F.lit(1).alias("_one"))
    agg = [F.collect_set("prop_id").alias("seen")]
    if with_null:
        agg.append(F.max(F.col("prop_id").isNull().cast("int")).alias("_has_null"))
    out = pairs.groupBy("srch_id").agg(*agg)
    if with_null:
        out = out.withColumn("seen_null", F.col("_has_null") == 1).drop("_has_null")
    return out


def in_blocks(users: DataFrame, items: DataFrame, item_rows: int | None = None, user_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Users and items with the keys ``_user_block`` and ``_item_block``, each pair of blocks meeting once.

    Blocks are drawn by hash and have about ``user_rows`` and ``item_rows`` rows.
    """
    item_blocks = max(1, -(-items.count() // (item_rows or ITEM_BLOCK_ROWS)))
    user_blocks = max(1, -(-users.count() // (user_rows or USER_BLOCK_ROWS)))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    users = users.withColumn("_user_block", F.pmod(F.xxhash64("srch_id"), F.lit(user_blocks)).cast("int")).withColumn("_item_block", every(item_blocks))
    items = items.withColumn("_item_block", F.pmod(F.xxhash64("prop_id"), F.lit(item_blocks)).cast("int")).withColumn("_user_block", every(user_blocks))
    return users, items


def blocked_pairs(users: DataFrame, items: DataFrame, item_rows: int | None = None, user_rows: int | None = None, limit: int = FACTOR_BROADCAST_ROWS) -> DataFrame:
    """Every (user, item) pair, formed by many tasks.

    Up to ``limit`` items are sent to all tasks, so that each user travels
    once. Of more items, or where a block size is given, each block meets
    each block of users in a task.
    """
    count = items.count()
    if count <= limit and not (item_rows or user_rows):
        tasks = max(1, -(-users.count() * count // PAIRS_PER_TASK))
        return users.repartition(tasks, "srch_id").crossJoin(F.broadcast(items))
    keys = ["_user_block", "_item_block"]
    users, items = in_blocks(users, items, item_rows, user_rows)
    return users.join(items, keys).drop(*keys)


def candidate_pairs(
    users: DataFrame,
    impressions: DataFrame,
    model: FactorModel,
    not_in: bool = False,
) -> DataFrame:
    """(user with a model row) x (model item not seen by that user), scored.

    With ``not_in`` the exclusion follows SQL ``NOT IN``: a user whose seen
    list contains NULL gets no pairs.
    """
    wanted = users.select("srch_id").distinct()
    u = model.users.join(wanted, "srch_id", "left_semi").select(
        "srch_id", F.col("factors").alias("Pu"), F.col("bias").alias("Bu")
    )
    seen = seen_sets(impressions, wanted, with_null=not_in)
    u = u.join(seen, "srch_id", "left")
    items = model.items.select("prop_id", F.col("factors").alias("Qi"), F.col("bias").alias("Bi"))
    pairs = blocked_pairs(u, items)
    keep = ~F.coalesce(F.array_contains(F.col("seen"), F.col("prop_id")), F.lit(False))
    if not_in:
        keep = keep & ~F.coalesce(F.col("seen_null"), F.lit(False))
    return pairs.where(keep).select(
        "srch_id",
        "prop_id",
        "Pu",
        "Bu",
        "Qi",
        "Bi",
        model.score(F.col("Pu"), F.col("Bu"), F.col("Qi"), F.col("Bi")).alias("predicted"),
    )


def _padded(vectors, rank: int):
    """Factor arrays as the rows of a matrix; what is missing counts as 0."""
    import numpy

    out = numpy.zeros((len(vectors), rank))
    for row, vector in enumerate(vectors):
        if vector is not None:
            values = [0.0 if v is None else v for v in list(vector)[:rank]]
            out[row, : len(values)] = values
    return out


def _best_of_block(mu: float, rank: int):
    """Scores a block of users against a block of items; keeps each user's k best unseen items."""

    def run(users, items):
        import numpy
        import pandas

        items = items.sort_values("prop_id")
        item_ids = items["prop_id"].to_numpy(numpy.int64)
        qm, item_bias = _padded(items["Qi"], rank), items["Bi"].astype("float64").fillna(0.0).to_numpy()
        found = []
        step = max(1, SCORES_AT_A_TIME // max(1, len(item_ids)))
        for start in range(0, len(users) if len(item_ids) else 0, step):
            part = users.iloc[start : start + step]
            pu, bu = _padded(part["Pu"], rank), part["Bu"].astype("float64").fillna(0.0).to_numpy()
            # Products are added by position, so scores equal those of the SQL expression.
            dot = numpy.zeros((len(part), len(item_ids)))
            for f in range(rank):
                dot += numpy.outer(pu[:, f], qm[:, f])
            scores = ((mu + bu[:, None]) + item_bias[None, :]) + dot
            for row, (user, k, seen) in enumerate(zip(part["srch_id"], part["k"], part["seen"])):
                s = scores[row]
                if seen is not None and len(seen):
                    s[numpy.isin(item_ids, numpy.asarray([v for v in seen if v is not None], dtype=numpy.int64))] = -numpy.inf
                valid = numpy.flatnonzero(s > -numpy.inf)
                take = min(int(k), len(valid))
                if take > 0:
                    kth = numpy.partition(s[valid], len(valid) - take)[len(valid) - take]
                    near = valid[s[valid] >= kth]
                    best = near[numpy.argsort(-s[near], kind="stable")[:take]]
                    found.append(pandas.DataFrame({"srch_id": user, "k": k, "prop_id": item_ids[best], "predicted": s[best]}))
        return pandas.concat(found) if found else pandas.DataFrame({"srch_id": [], "k": [], "prop_id": [], "predicted": []})

    return run


def _number(col: str) -> Column:
    """A bias, with 0 for what is missing or no number."""
    return F.coalesce(F.nanvl(F.col(col).cast("double"), F.lit(0.0)), F.lit(0.0))


def _length(vector: str) -> Column:
    squares = F.transform(vector, lambda v: F.coalesce(v.cast("double"), F.lit(0.0)) * F.coalesce(v.cast("double"), F.lit(0.0)))
    return F.coalesce(F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)), F.lit(0.0))


def sorted_blocks(items: DataFrame, user_length: float, rows: int) -> DataFrame:
    """Items with ``_item_block``: blocks of ``rows`` items, from 0 with those that score highest at best.

    That is for users whose factors have the length ``user_length``.
    """
    from roomrank.operators.sampling import assign_row_ids

    best = items.withColumn("_best", _number("Bi") + _length("Qi") * user_length)
    placed = assign_row_ids(best, [F.col("_best").desc()], col="_place")
    return placed.withColumn("_item_block", F.floor((F.col("_place") - 1) / rows).cast("int")).drop("_best", "_place")


def blocks_in_reach(users: DataFrame, items: DataFrame, mu: float) -> DataFrame:
    """Each user with every ``_item_block`` but the first whose items may score ``_reached`` or more.

    No item scores above the block's largest bias plus the product of the
    user's length and the block's longest factors. A NULL ``_reached`` keeps all blocks.
    """
    limits = items.groupBy("_item_block").agg(F.max(_number("Bi")).alias("_top_bias"), F.max(_length("Qi")).alias("_top_length"))
    last = items.agg(F.max("_item_block")).first()[0]
    if not last:
        return users.where("false").withColumn("_item_block", F.lit(0))
    parts = [F.lit(float(mu)), _number("Bu"), F.col("_top_bias"), _length("Pu") * F.col("_top_length")]
    rounding = 1e-9 * sum((F.abs(p) for p in parts), F.lit(0.0))
    met = users.withColumn("_item_block", F.explode(F.sequence(F.lit(1), F.lit(last)))).join(F.broadcast(limits), "_item_block")  # a row a block
    return met.where(F.col("_reached").isNull() | (sum(parts, rounding) >= F.col("_reached"))).drop("_top_bias", "_top_length")


def best_unseen(users: DataFrame, model: FactorModel, k_col: str, item_rows: int | None = None, user_rows: int | None = None) -> DataFrame:
    """Each user's k best unseen catalogue items: ``(srch_id, rank, prop_id, predicted)``.

    ``users`` holds srch_id, Pu, Bu, seen (array of prop_id) and the wanted
    count ``k_col``. Blocks of users meet blocks of items, and only a user's k
    best of each block leave a task; the best of these are the answer. Blocks
    that can't hold one of a user's k best are skipped. A NaN bias counts as
    missing; items whose score is NaN are never recommended.
    """
    from roomrank.session import work_dir

    rank = model.rank
    if rank is None:
        longest = [t.agg(F.max(F.size("factors"))).first()[0] or 0 for t in (model.users, model.items)]
        rank = max(0, *longest)
    item_rows = item_rows or ITEM_BLOCK_ROWS
    users = users.select("srch_id", "Pu", "Bu", "seen", F.col(k_col).cast("int").alias("k"))
    items = model.items.select("prop_id", F.col("factors").alias("Qi"), F.col("bias").alias("Bi"))
    keys = ["_user_block", "_item_block"]

    def scored(users: DataFrame, items: DataFrame) -> DataFrame:
        return users.groupBy(*keys).cogroup(items.groupBy(*keys)).applyInPandas(
            _best_of_block(float(model.mu), rank), "srch_id bigint, k int, prop_id int, predicted double"
        )

    if catalogue_size(model) <= item_rows:
        of_blocks = scored(*in_blocks(users, items, item_rows, user_rows))
    else:
        work_dir(users.sparkSession)
        user_blocks = max(1, -(-users.count() // (user_rows or USER_BLOCK_ROWS)))
        users = users.withColumn("_user_block", F.pmod(F.xxhash64("srch_id"), F.lit(user_blocks)).cast("int")).checkpoint()
        usual = users.agg(F.avg(F.nanvl(_length("Pu"), F.lit(0.0)))).first()[0] or 0.0
        items = sorted_blocks(items, usual, item_rows).checkpoint()

        def met(users: DataFrame) -> DataFrame:
            wanted = users.select(*[F.col(c).alias(c) for c in keys]).distinct()  # aliases, as users and items meet again
            return scored(users, items.join(maybe_broadcast(wanted), "_item_block"))

        top = met(users.withColumn("_item_block", F.lit(0))).checkpoint()
        reached = top.groupBy("srch_id").agg(F.when(F.count("*") >= F.max("k"), F.min("predicted")).alias("_reached"))
        left = blocks_in_reach(users.join(reached, "srch_id", "left"), items, model.mu).drop("_reached")
        of_blocks = top.unionByName(met(left))
    return top_k(of_blocks, "k").select("srch_id", "rank", "prop_id", "predicted")


def _users_with_seen(users: DataFrame, impressions: DataFrame, model: FactorModel) -> DataFrame:
    wanted = users.select("srch_id").distinct()
    u = model.users.join(wanted, "srch_id", "left_semi").select(
        "srch_id", F.col("factors").alias("Pu"), F.col("bias").alias("Bu")
    )
    return u.join(seen_sets(impressions, wanted), "srch_id", "left")


def top_k(scored: DataFrame, k: int | str, by: str = "srch_id", score: str = "predicted", item: str = "prop_id") -> DataFrame:
    """Keep the k best rows per ``by`` (score descending, item ascending) with ``rank``.

    ``k`` is a number or the name of a per-row column. With a literal k,
    Spark plans a ``WindowGroupLimit`` that keeps k rows per group inside
    each task before the shuffle.
    """
    w = Window.partitionBy(by).orderBy(F.col(score).desc_nulls_last(), F.col(item).asc_nulls_last())
    limit = F.col(k) if isinstance(k, str) else F.lit(int(k))
    ranked = scored.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= limit)


def recommend(
    users: DataFrame,
    impressions: DataFrame,
    model: FactorModel,
    k: int = S.DEFAULT_TOP_K,
) -> DataFrame:
    """Top-k unseen model items per requested user: ``(srch_id, rank, prop_id, predicted)``.
    """
    return best_unseen(_users_with_seen(users, impressions, model).withColumn("_k", F.lit(int(k))), model, "_k")


def recommend_requests(
    requests: DataFrame,
    impressions: DataFrame,
    model: FactorModel,
    default_k: int = S.DEFAULT_TOP_K,
) -> DataFrame:
    """Answer each request with its own k (NULL means ``default_k``, k <= 0 none).

    Scoring runs once per distinct requested user and keeps the largest k
    any request asks for; each request then takes its own first k ranks.
    """
    reqs = requests.select(
        "request_id", "srch_id", F.coalesce(F.col("k"), F.lit(int(default_k))).alias("k")
    ).where(F.col("k") > 0)
    per_user = reqs.groupBy("srch_id").agg(F.max("k").alias("_k"))
    users = _users_with_seen(per_user, impressions, model).join(per_user, "srch_id")
    best = best_unseen(users, model, "_k")
    return reqs.join(best, "srch_id").where(F.col("rank") <= F.col("k")).select(
        "request_id", "srch_id", "rank", "prop_id", "predicted"
    )


def export_shared_index(model: FactorModel) -> DataFrame:
    """The five-column form ``idx, Pu, Qi, Bu, Bi``; users and items share idx."""
    users = model.users.select(F.col("srch_id").cast("bigint").alias("idx"), F.col("factors").alias("Pu"), F.col("bias").alias("Bu"))
    items = model.items.select(F.col("prop_id").cast("bigint").alias("idx"), F.col("factors").alias("Qi"), F.col("bias").alias("Bi"))
    return users.join(items, "idx", "full").select("idx", "Pu", "Qi", "Bu", "Bi")


def bias_model(ratings: DataFrame, reg_item: float = 0.0, reg_user: float = 0.0) -> tuple[float, DataFrame, DataFrame, int]:
    """Global mean, item biases ``mean(r - mu)`` and user biases ``mean(r - mu - bi)``.

    Returns (mu, items(prop_id, bi), users(srch_id, bu), n). Two grouped
    aggregations and one join with the item biases.
    """
    stats = ratings.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mu")).first()
    n, mu = int(stats["n"]), float(stats["mu"] if stats["mu"] is not None else 0.0)
    items = ratings.groupBy("prop_id").agg(
        (F.sum(F.col("rating") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(reg_item))).alias("bi")
    )
    with_bi = ratings.join(maybe_broadcast(items), "prop_id", "left")
    users = with_bi.groupBy("srch_id").agg(
        (F.sum(F.col("rating") - F.lit(mu) - F.coalesce(F.col("bi"), F.lit(0.0))) / (F.count(F.lit(1)) + F.lit(reg_user))).alias("bu")
    )
    return mu, items, users, n


def train_factors(
    ratings: DataFrame,
    rank: int = S.FACTOR_RANK,
    iterations: int = S.FACTOR_ITERATIONS,
    reg: float | None = None,
    seed: int = S.SEED,
) -> FactorModel:
    """Fit mu, user and item biases, then ALS factors on what the biases leave.

    The biases are grouped means, and the factors model the residual
    ``r - mu - bu - bi``. Repeated (user, item) pairs count as separate
    observations. Without ``reg`` the penalty is the one of ``PENALTIES`` with
    the smallest error on a tenth of the rows, held out by hash.
    """
    from roomrank.operators.als import fit_lists, rated_hotels
    from roomrank.session import default_store, work_dir

    work_dir(ratings.sparkSession)
    mu, items_b, _, _ = bias_model(ratings)
    # One row per hotel, checkpointed so that the grouped means aren't computed again.
    items_b = items_b.checkpoint()
    left = (F.col("rating") - F.lit(mu) - F.coalesce(F.col("bi"), F.lit(0.0))).alias("left")
    rows = ratings.join(maybe_broadcast(items_b), "prop_id", "left").select("srch_id", "prop_id", left)
    # A search's bias and its list of hotels come from the same grouping, so each rating is shuffled once.
    lists = rows.groupBy("srch_id").agg((F.sum("left") / F.count(F.lit(1))).alias("bu"), rated_hotels("left", seed).alias("rated"))
    lists = default_store(ratings.sparkSession).save(lists, "lists")
    users_b = lists.select("srch_id", "bu")
    resid = F.transform("rated", lambda r: r.withField("rating", r["rating"] - F.col("bu")))
    lists = lists.where("not isnan(bu)").select("srch_id", resid.alias("rated"))
    uf, itf = fit_lists(lists, rank, iterations, PENALTIES if reg is None else (reg,), seed)
    users = users_b.join(uf, "srch_id", "left").select("srch_id", "factors", F.col("bu").alias("bias"))
    items = items_b.join(itf, "prop_id", "left").select("prop_id", "factors", F.col("bi").alias("bias"))
    return FactorModel(users, items, mu, rank)
