"""An exact Jaccard similarity self-join of word n-gram sets, using vertical partitioning.

Based on Rong et al., "Fast and scalable distributed set similarity joins for big data analytics"
(2017). N-grams are globally ordered by ascending frequency, and pivots partition that order into
equal-sized *fragments*. Each set is split into one segment per fragment. A pair's overlap is
computed per fragment and then summed. Candidates are generated with prefix and positional filters,
which have no false negatives.

Connected components can be found without computing every edge. Each set is first compared with one
central *hub*, which groups a cluster of near-duplicates with one comparison per member. All
candidate pairs that still span different groups are then compared, so the components are exact.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillroll.functions import named_struct
from tillroll.llm.corpus import array_sum, row_key, join_document_results
from tillroll.llm.shingles import SHINGLES_PER_TASK, index_shingles
from tillroll.operators.graph import connected_components
from tillroll.operators.joins import join_lookup, unique_column_name
from tillroll.sources.scratch import materialize

# Another hub pass is only worthwhile if it could save more than this many prefix join comparisons.
MEETINGS_WORTH_A_PASS = 20_000_000
_TILE_SETS = 256
_INDEX_ENTRY_COLUMNS = ("set_id", "group", "size", "rest")


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for joining sets whose Jaccard similarity is at least ``percent`` / 100.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than n words yields
    a single n-gram containing all of them. Null or blank text yields the empty set, which matches
    nothing. N-grams are compared by their 64-bit hashes.
    """

    percent: int
    members: DataFrame
    tokens: DataFrame
    pivots: list[float]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        words: int = 5,
        percent: int = 75,
        fragments: int = 8,
        shingles_per_task: int = SHINGLES_PER_TASK,
    ) -> "JaccardJoin":
        """Index ``docs`` for the similarity join.

        ``fragments`` and ``shingles_per_task`` only control partitioning and do not affect results.
        """
        if words < 1 or fragments < 1 or not 0 < percent <= 100:
            raise ValueError(
                "Words and fragments must be positive, and percent from 1 to 100."
            )
        members, pieces = index_shingles(docs, words, shingles_per_task)
        tokens = materialize(_apply_global_token_order(pieces, members, percent))
        quantiles = [i / fragments for i in range(1, fragments + 1)]
        pivots = tokens.select(_place().alias("place")).approxQuantile(
            "place", quantiles, 0.01
        )
        return cls(percent, members.drop("number"), tokens, pivots[:-1])

    def memberships(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``set_id``. Duplicates share a set."""
        return self.members.select("row.doc_id", "n_shingles", "set_id")

    def links(self) -> DataFrame:
        """Return ``a``, ``b``, ``overlap`` and ``jaccard`` once per similar pair of distinct sets.

        A cluster of n near-duplicates yields up to n^2 / 2 pairs. :meth:`components` avoids that
        cost.
        """
        entries = self._contested(self._prefixes())
        return self._verified(self._all_candidates(entries)).select(
            "a", "b", "overlap", "jaccard"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows similar to it.

        The count includes exact duplicates.
        """
        row_counts = self.members.dropna(subset="set_id").groupBy("set_id").count()
        edges = array(
            *(named_struct(own=col(x), set_id=col(y)) for x, y in ("ab", "ba"))
        )
        neighbours = join_lookup(
            self.links().select(inline(edges)), row_counts, "set_id"
        )
        totals = (
            row_counts.union(neighbours.select("own", "count"))
            .groupBy("set_id")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        joined = join_lookup(self.members, totals, "set_id", "left")
        return joined.select("row.doc_id", coalesce("n_links", lit(0)).alias("n_links"))

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and connected component.

        ``component_id`` is the smallest id in the component, or null if all its ids are null.
        ``component_size`` is its row count. Rows are clustered by text only, so duplicate rows
        share a component but rows that only share an id do not. Empty input yields empty output.
        """
        return self.grouped_rows().select(
            "row.doc_id", "n_shingles", "component_id", "component_size"
        )

    def grouped_rows(self) -> DataFrame:
        """Return :meth:`components` by ``row`` key, with ``leads`` flagging the canonical rows."""
        is_blank = col("set_id").isNull()
        joined = join_lookup(self.members, self._groups(), "set_id", "left")
        labelled = joined.withColumn("group", coalesce("group", "set_id"))
        min_key = F.min(struct(col("row.doc_id").isNull().alias("anonymous"), "row"))
        group_stats = (
            labelled.filter(~is_blank)
            .groupBy("group")
            .agg(min_key["row"].alias("first"), count("*").alias("rows"))
            .filter(col("rows") > 1)
        )
        canonical_key = coalesce("first", "row")
        return join_lookup(labelled, group_stats, "group", "left").select(
            "row",
            "n_shingles",
            canonical_key["doc_id"].alias("component_id"),
            coalesce("rows", lit(1)).alias("component_size"),
            (canonical_key == col("row")).alias("leads"),
        )

    def _groups(self) -> DataFrame:
        """Return the ``group`` label of each ``set_id`` that is similar to another set."""
        entries = self._prefixes().withColumn("outsider", lit(True))
        groups = None
        cost_history: list[float] = []
        while True:
            groups = self._merged(
                groups, self._hub_candidates(entries, attempt=len(cost_history))
            )
            entries = self._contested(_relabel_groups(self._prefixes(), groups))
            comparisons = entries.filter("outsider").agg(
                F.sum(col("partners").cast("double"))
            )
            cost_history.append(comparisons.first()[0] or 0)
            stalled = len(cost_history) > 2 and cost_history[-1] > cost_history[-3] / 2
            if cost_history[-1] <= MEETINGS_WORTH_A_PASS or stalled:
                break
        return (
            self._merged(groups, self._all_candidates(entries))
            if cost_history[-1]
            else groups
        )

    def _merged(self, groups: DataFrame | None, candidates: DataFrame) -> DataFrame:
        edges = self._verified(candidates).select("group_a", "group_b").toDF("a", "b")
        labels = (
            connected_components(edges)
            .select("node", "component")
            .toDF("set_id", "group")
        )
        if groups is not None:
            labels = _relabel_groups(groups, labels).unionByName(labels).distinct()
        return materialize(labels)

    def _prefixes(self) -> DataFrame:
        """Return each set's prefix: the tokens that could be the first shared with a similar set.

        An entry is an ``anchor`` if that similar set could be at least as large as its own. The
        first shared token is always an anchor in the smaller set of a similar pair, so texts that
        only share long boilerplate are never compared.
        """
        suffix_size, size = col("rest"), col("size")
        prefix_tokens = self.tokens.filter(100 * suffix_size >= self.percent * size)
        return prefix_tokens.withColumn("group", col("set_id")).select(
            "token",
            "rarity",
            self._reaches(suffix_size, size, size).alias("anchor"),
            *_INDEX_ENTRY_COLUMNS,
        )

    def _reaches(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def _may_link(self) -> Column:
        """Return whether two sets are in different groups and pass the positional filter.

        If this is their first shared token, the shorter suffix is an upper bound on their overlap.
        """
        max_overlap = least("rest", "other.rest")
        is_cross_group = col("group") != col("other.group")
        return is_cross_group & self._reaches(
            max_overlap, col("size"), col("other.size")
        )

    def _contested(self, entries: DataFrame) -> DataFrame:
        """Keep entries whose token occurs in multiple groups, flagging those outside the largest.

        Each entry gets its token's ``sets`` and ``anchors`` counts, and ``partners``, the number of
        entries it must be compared with.
        """
        is_anchor = col("anchor")
        group_stats = entries.groupBy("token", "group").agg(
            count("*").alias("sets"),
            count_if(is_anchor).alias("anchors"),
            F.min(when(is_anchor, col("size"))).alias("smallest"),
        )
        token_stats = group_stats.groupBy("token").agg(
            F.sum("sets").alias("sets"),
            F.sum("anchors").alias("anchors"),
            F.min("smallest").alias("smallest"),
            F.max(struct("sets", "group")).alias("largest"),
        )
        flagged_entries = (
            join_lookup(
                entries, token_stats.filter(col("largest.sets") < col("sets")), "token"
            )
            .filter(self._reaches(col("rest"), col("size"), col("smallest")))
            .withColumn("outsider", col("group") != col("largest.group"))
            .withColumn(
                "partners", when(is_anchor, col("sets")).otherwise(col("anchors"))
            )
        )
        return materialize(flagged_entries.drop("largest", "smallest"))

    def _hub_candidates(self, entries: DataFrame, attempt: int) -> DataFrame:
        """Generate at most one candidate pair per set, using the top-ranked hub among its tokens.

        The first pass selects the sets with the fewest rare n-grams as hubs. Later passes sample
        hubs by hash, so they most likely come from the largest remaining cluster.
        """
        hub_rank = xxhash64(lit(attempt), "set_id") if attempt else col("rarity")
        best_hub = F.min(struct(hub_rank.alias("merit"), *_INDEX_ENTRY_COLUMNS)).alias(
            "other"
        )
        hubs = entries.filter("outsider AND anchor").groupBy("token").agg(best_hub)
        pairs = join_lookup(entries, hubs, "token").filter(self._may_link())
        return _get_distinct_pairs(
            pairs.groupBy("set_id", "group").agg(F.min("other").alias("other"))
        )

    def _all_candidates(self, entries: DataFrame) -> DataFrame:
        """Generate all cross-group pairs that pass the filters. Each includes an ``outsider``.

        A token's sets are hashed into tiles, salting the join to spread frequent tokens over many
        tasks. Anchors occupy the first tiles, and only anchors are joined to the remaining tiles.
        """
        is_anchor = col("anchor")
        salt = xxhash64("set_id")
        anchor_tiles = ceil(col("anchors") / _TILE_SETS)
        other_tiles = ceil((col("sets") - col("anchors")) / _TILE_SETS)
        tile = when(is_anchor, pmod(salt, anchor_tiles)).otherwise(
            anchor_tiles + pmod(salt, other_tiles)
        )
        tiled = entries.select(
            "token", tile.alias("tile"), struct(*_INDEX_ENTRY_COLUMNS).alias("other")
        )
        probe_tiles = explode(
            sequence(
                lit(0), anchor_tiles + when(is_anchor, other_tiles).otherwise(0) - 1
            )
        )
        probes = entries.filter("outsider").withColumn("tile", probe_tiles)
        return _get_distinct_pairs(
            join_lookup(probes, tiled, ["token", "tile"]).filter(self._may_link())
        )

    def _segments(self) -> DataFrame:
        """Return one row per set and fragment, with a map from token to weight."""
        fragment = sum(
            ((_place() > pivot).cast("int") for pivot in self.pivots), lit(0)
        )
        weights = map_from_entries(collect_list(struct("token", "weight")))
        tokens = self.tokens.withColumn("fragment", fragment)
        return tokens.groupBy("set_id", "fragment", "size").agg(
            weights.alias("segment")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Sum each candidate's per-fragment overlaps and keep the pairs that meet the threshold."""
        segments = self._segments()
        left, right = (
            segments.toDF(end, "fragment", f"size_{end}", f"of_{end}") for end in "ab"
        )
        segment_pairs = join_lookup(
            join_lookup(candidates, left, "a"), right, ["b", "fragment"]
        )
        shared_weights = map_zip_with(
            "of_a", "of_b", lambda _, w_a, w_b: when(w_a == w_b, w_a).otherwise(0)
        )
        overlap = col("overlap")
        sizes = (col("size_a"), col("size_b"))
        return (
            segment_pairs.withColumn("partial", array_sum(map_values(shared_weights)))
            .groupBy(*candidates.columns, *sizes)
            .agg(F.sum("partial").alias("overlap"))
            .filter(self._reaches(overlap, *sizes))
            .withColumn("jaccard", overlap / (sizes[0] + sizes[1] - overlap))
        )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one row per component of :meth:`JaccardJoin.components`, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by the lowest
    text hash, then by the lowest values of the other columns, so identical rows are deduplicated.
    Texts without words match nothing and are kept. ``options`` are passed to
    :meth:`JaccardJoin.of`.
    """
    key_counts = (
        JaccardJoin.of(docs, **options)
        .grouped_rows()
        .groupBy("row", "leads")
        .agg(count("*").alias("copies"))
    )
    # Most rows are kept as is, so join only the duplicate keys, which Spark can often broadcast.
    duplicate_keys = materialize(key_counts.filter("NOT leads OR copies > 1"))
    keep_col = unique_column_name("_leads", docs)
    flagged = join_document_results(
        docs, duplicate_keys, lambda match: {keep_col: match["leads"]}
    )
    unique_docs, tied_docs = (
        flagged.filter(cond).drop(keep_col)
        for cond in (col(keep_col).isNull(), col(keep_col))
    )
    if duplicate_keys.filter("leads").isEmpty():
        return unique_docs
    packed = tied_docs.select(row_key().alias("row"), struct("*").alias("columns"))
    deduped = packed.groupBy("row").agg(
        min_by("columns", to_json("columns")).alias("columns")
    )
    return unique_docs.union(deduped.select("columns.*"))


def _apply_global_token_order(
    pieces: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Add each token's inclusive suffix size in n-grams (``rest``) and its set's ``rarity``.

    Sets that share too few n-grams with all other sets combined cannot match and are pruned.
    """
    sets = (
        members.dropna(subset="set_id")
        .select("number", "set_id", col("n_shingles").alias("size"))
        .repartition("number")
        .distinct()
    )
    set_window = Window.partitionBy("number").orderBy(desc("frequency"), desc("token"))
    running_window = set_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = set_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency_score = F.round(col("weight") * (1_000 - 1_000 / col("frequency"))).cast(
        "long"
    )
    return (
        pieces.repartition("number")
        .groupBy("number", "token", "frequency")
        .agg(F.sum("weight").alias("weight"))
        .join(sets.hint("merge"), "number")
        .withColumn("familiar", frequency_score)
        .withColumns(
            {
                "rest": F.sum("weight").over(running_window),
                "shared": F.sum("weight").over(full_window),
                "rarity": 1 - F.sum("familiar").over(full_window) / col("size") / 1_000,
            }
        )
        .filter(100 * col("shared") >= percent * col("size"))
        .drop("number", "shared", "familiar")
    )


def _place() -> Column:
    """Return a numeric sort key for the global token order: by frequency, then by hash."""
    return col("frequency") + col("token") / 2.0**64


def _get_distinct_pairs(candidates: DataFrame) -> DataFrame:
    endpoints = (struct("set_id", "group"), struct("other.set_id", "other.group"))
    low = least(*endpoints)
    high = greatest(*endpoints)
    pairs = candidates.select(
        low["set_id"], high["set_id"], low["group"], high["group"]
    )
    return pairs.toDF("a", "b", "group_a", "group_b").distinct()


def _relabel_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each ``group`` label, which is a member set's id, with that set's new group."""
    label_mapping = groups.select(
        col("set_id").alias("group"), col("group").alias("new_group")
    )
    joined = join_lookup(df, label_mapping, "group", "left")
    return joined.withColumn("group", coalesce("new_group", "group")).drop("new_group")
