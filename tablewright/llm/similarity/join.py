"""Jaccard self-join of a corpus for near-duplicate detection and removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.llm.rows import ID, TEXT, join_results, with_row_key
from tablewright.llm.similarity import verification
from tablewright.llm.similarity.components import connected_components
from tablewright.llm.similarity.sets import (
    SimilarityConfig,
    build_ordered_sets,
    screen_candidates,
    build_sketches,
)
from tablewright.llm.similarity.signatures import (
    choose_size_boundary,
    generate_signatures,
)
from tablewright.operators.relational.joins import join_lookup
from tablewright.workspace import broadcast_if_small, delete_staged, stage


class JaccardJoin:
    """Exact similarity self-join over a DataFrame's texts, with no missed or estimated matches.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle
    size yields one shingle of all its words. Null texts and texts without words match nothing, not
    even their exact duplicates. Identical texts are processed once, however many rows contain them.

    ``boundary`` overrides the cost-based size boundary; it does not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: SimilarityConfig = SimilarityConfig(),
        boundary: int | None = None,
    ) -> None:
        self._similarity = config
        self._docs, self._key = with_row_key(docs)
        texts_df = self._docs.select(F.col(self._key).alias("row"), ID, TEXT)
        sketches_df = build_sketches(texts_df, config)
        self._rows = stage(sketches_df.drop("lowest"))
        # Order rows by id, nulls last.
        self._rank = F.struct(F.isnull(ID).alias("lacks_id"), ID, "row")
        grouped_by_text = self._rows.where("size > 0").groupBy("digest", "size")
        first_rows_df = grouped_by_text.agg(F.min(self._rank).alias("first"))
        self._distinct = stage(first_rows_df.withColumn("row", F.col("first.row")))

        candidates_df = screen_candidates(sketches_df, self._distinct, config)
        delete_staged(sketches_df)
        self._sets = build_ordered_sets(texts_df, candidates_df, config)
        self.boundary = (
            choose_size_boundary(self._sets, config) if boundary is None else boundary
        )
        self._lists = verification.build_posting_lists(
            generate_signatures(self._sets, config, self.boundary)
        )

    def components(self) -> DataFrame:
        """Return all rows with ``n_shingles`` and ``component_id``, the component's smallest id.

        ``component_id`` is null only if every id in the connected component is null.
        """
        output_cols = named(n_shingles=F.col("size"), component_id=F.col("first")[ID])
        return join_results(
            self._docs, self._firsts().select(self._key, *output_cols), self._key
        )

    def representatives(self) -> DataFrame:
        """Deduplicate to one unmodified row per component, keeping the one with the smallest id."""
        duplicate_keys_df = (
            self._firsts()
            .where(F.col(self._key) != F.col("first.row"))
            .select(self._key)
        )
        return join_results(
            self._docs,
            broadcast_if_small(stage(duplicate_keys_df)),
            self._key,
            "left_anti",
        )

    def copies(self) -> DataFrame:
        """Map the id of each row containing words to ``text_id``, the smallest id with the same text."""
        text_ids_df = self._distinct.select(
            "digest", F.col("first")[ID].alias("text_id")
        )
        return join_lookup(self._rows, text_ids_df, "digest").select(ID, "text_id")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct texts, identified by ``text_id`` (see :meth:`copies`)."""
        groups_df = stage(
            verification.assign_leaders(self._lists).withColumn("linked", F.lit(False))
        )
        matches_df = stage(self._compare(groups_df, every_link=True).distinct())
        ids_df = self._distinct.select("row", F.col("first")[ID].alias(ID))
        id_pairs_df = join_lookup(
            join_lookup(matches_df, ids_df, "row"),
            ids_df.toDF("other", "other_id"),
            "other",
        )
        sorted_ids = F.sort_array(F.array(ID, "other_id"))
        return id_pairs_df.select(
            sorted_ids[0].alias(ID), sorted_ids[1].alias("other_id")
        )

    def _firsts(self) -> DataFrame:
        """Return each row's key and ``size``, and its component's representative row as ``first``."""
        leaders_df = stage(verification.assign_leaders(self._lists))
        groups_df = stage(
            verification.compare_with_leaders(leaders_df, self._sets, self._similarity)
        )
        leader_edges_df = groups_df.where("linked").select("row", "leader")
        roots_df = connected_components(
            leader_edges_df.union(self._compare(groups_df, every_link=False))
        )

        labeled_df = self._distinct.join(
            roots_df.withColumnRenamed("node", "row"), "row", "left"
        )
        labeled_df = stage(labeled_df.withColumn("root", F.coalesce("root", "row")))
        representatives_df = stage(
            labeled_df.groupBy("root").agg(F.min("first").alias("first"))
        )
        digest_lookup_df = stage(
            join_lookup(
                labeled_df.select("digest", "root"), representatives_df, "root"
            ).drop("root")
        )
        rows_df = join_lookup(self._rows, digest_lookup_df, "digest", "left")
        representative = F.coalesce("first", self._rank).alias("first")
        return rows_df.select(F.col("row").alias(self._key), "size", representative)

    def _compare(self, groups_df: DataFrame, every_link: bool) -> DataFrame:
        return verification.compare_in_tiles(
            self._lists, groups_df, self._sets, self._similarity, every_link
        )
