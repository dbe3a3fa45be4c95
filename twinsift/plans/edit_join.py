"""Exact edit-distance joins built from equi-joins.

Two rows match if they are equal in the ``block`` columns and each of ``fields`` is within
``max_distance`` edits. The candidate generation strategy depends on the size of the block:

* a small block is compared pairwise, which costs a bounded number of comparisons per row;
* a skewed block is shuffled once, to a single task, where bit sketches prune nearly all of its pairs;
* an oversized block, too large for one task, is indexed by signatures, which distribute it across the
  cluster and co-locate only similar rows. One example is a placeholder passport number shared by a
  third of all rows. The first field is indexed if it is selective enough; otherwise the fields are
  joined one at a time.

All strategies are exact and nothing is capped. Inputs are read several times, so callers should pass
materialized DataFrames or cheap projections of them. Rows must be distinct and non-null in the block
columns and the fields. Results contain the block columns, every other column suffixed with ``_1`` and
``_2``, one ``<field>_distance`` per field and their sum, ``total_distance``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from twinsift.functions.fields import all_not_null
from twinsift.plans import signatures, sketches
from twinsift.plans.affixes import find_common_affixes, with_affixes
from twinsift.plans.blocks import SkewedBlocks, replicate_to_tiles
from twinsift.plans.lineage import materialize, spool
from twinsift.plans.skew import (
    hash_sql,
    prefilter_by_keys,
    skew_join,
    spread,
    add_side_suffix,
    union_all,
)
from twinsift.session import get_parallelism

# Maximum block size for pairwise comparison at one, two, and three or more edits. At about these
# sizes, a row's comparisons cost as much as shuffling its signatures.
DIRECT_BLOCK_SIZES = (100, 400, 1_000)
# Maximum block size for sketch comparison in a single task, at one edit per field. More edits lower the limit.
SKETCHED_BLOCK_ROWS = 30_000
# A field is selective if, on average, a row shares its value with at most this many rows in its block.
SELECTIVE_VALUE_ROWS = 10
# Computing signatures for fewer rows than this takes less time than launching a task.
ROWS_WORTH_A_TASK = 500


def fuzzy_self_join(
    rows: DataFrame, block: Sequence[str], fields: Sequence[str], max_distance: int = 1
) -> DataFrame:
    """Return each matching pair that differs in ``fields`` once. Side 1 sorts first by those fields."""
    return _EditJoin(block, fields, max_distance, one_table=True).pairs(
        _JoinInputs(rows, rows)
    )


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    fields: Sequence[str],
    max_distance: int = 1,
) -> DataFrame:
    """Join ``left`` (side 1) to its exact and fuzzy matches in ``right`` (side 2), ideally the larger input."""
    return _EditJoin(block, fields, max_distance, one_table=False).pairs(
        _JoinInputs(left, right)
    )


def find_incremental_pairs(
    new_rows: DataFrame, existing_rows: DataFrame, block: Sequence[str], field: str
) -> DataFrame:
    """Return the one-edit :func:`fuzzy_self_join` pairs that involve ``new_rows``, with ``is_new`` for each side.

    Existing rows are shuffled at most once, and only if their block may gain a row. They are not
    compared with each other again.
    """
    candidates = prefilter_by_keys(existing_rows, new_rows, block)
    rows = new_rows.selectExpr("*", "true AS is_new").unionByName(
        candidates.selectExpr("*", "false AS is_new")
    )
    rows = materialize(rows)
    pairs = fuzzy_join(rows.filter("is_new"), rows, block, [field]).filter(
        f"{field}_1 < {field}_2 OR NOT is_new_2"
    )
    return order_pair_sides(pairs, [field])


def find_pairs_within_total_distance(
    rows: DataFrame, block: Sequence[str], fields: Sequence[str], max_total: int = 1
) -> DataFrame:
    """Return the :func:`fuzzy_self_join` pairs whose distances sum to at most ``max_total``.

    Oversized blocks are handled as two cases: a pair either differs in one field, so the other fields
    extend the blocking key, or stays below the limit in every field.
    """
    join = _EditJoin(block, fields, max_total, one_table=True, total=max_total)
    results, oversized = join.in_bounded_blocks(
        _JoinInputs(rows, rows), min(DIRECT_BLOCK_SIZES)
    )
    results = [join.measured(pairs) for pairs in results]
    if oversized:
        oversized_rows = oversized.inside(rows)
        results.append(
            find_pairs_differing_in_one_field(
                oversized_rows, block, fields, max_total
            ).drop("differing_field", "value_1", "value_2")
        )
        if max_total > 1:
            multiple_fields_differ = f"total_distance > greatest(0, {', '.join(f'{field}_distance' for field in fields)})"
            results.append(
                fuzzy_self_join(oversized_rows, block, fields, max_total - 1).filter(
                    multiple_fields_differ
                )
            )
    return union_all(results).filter(f"total_distance <= {max_total}")


def find_pairs_differing_in_one_field(
    rows: DataFrame, block: Sequence[str], fields: Sequence[str], max_distance: int = 1
) -> DataFrame:
    """Return the :func:`fuzzy_self_join` pairs that differ only in ``differing_field`` (``value_1`` vs ``value_2``)."""
    pairs = fuzzy_self_join(
        explode_fields(rows, fields),
        [*block, "differing_field", *fields],
        ["value"],
        max_distance,
    )
    return reassemble_pairs(pairs, fields)


def explode_fields(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per input row and field, with the ``differing_field`` blanked and its text moved to ``value``."""
    other_columns = [column for column in rows.columns if column not in fields]
    if len(fields) == 1:
        # Spark keeps plain literals out of a shuffle, but not those produced by stack().
        (field,) = fields
        return rows.selectExpr(
            *other_columns,
            f"'{field}' AS differing_field",
            f"{field} AS value",
            f"'' AS {field}",
        )
    stack_args = []
    for differing_field in fields:
        stack_args += [
            f"'{differing_field}'",
            differing_field,
            *("''" if field == differing_field else field for field in fields),
        ]
    stack_expr = f"stack({len(fields)}, {', '.join(stack_args)}) AS (differing_field, value, {', '.join(fields)})"
    return rows.selectExpr(*other_columns, stack_expr)


def reassemble_pairs(pairs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Convert pairs of :func:`explode_fields` rows back into pairs of complete rows."""
    field_exprs = (
        f"if(differing_field = '{field}', value_{suffix}, {default}) AS {field}_{suffix}"
        for field in fields
        for suffix, default in ((1, field), (2, field), ("distance", 0))
    )
    return pairs.selectExpr("*", *field_exprs).drop(*fields, "value_distance")


def order_pair_sides(pairs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Swap the ``_1`` and ``_2`` columns where needed so that side 1 sorts first by ``fields``."""

    def swap_expr(column: str) -> str:
        base_name, _, side = column.rpartition("_")
        return (
            f"if(_in_order, {column}, {base_name}_{3 - int(side)}) AS {column}"
            if side in ("1", "2")
            else column
        )

    return pairs.selectExpr("*", f"{_pair_order_sql(fields)} AS _in_order").selectExpr(
        *map(swap_expr, pairs.columns)
    )


class _JoinInputs(NamedTuple):
    """The two inputs of a join. In a self-join they remain the same DataFrame, so Spark shuffles it only once."""

    left: DataFrame
    right: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> _JoinInputs:
        left = transform(self.left)
        return _JoinInputs(
            left, left if self.right is self.left else transform(self.right)
        )


@dataclass(frozen=True)
class _EditJoin:
    """An edit-distance join specification. With ``one_table``, each pair appears once and self-pairs are excluded.

    If ``total`` is set, pairs whose distances sum to more than it may be omitted.
    """

    block: Sequence[str]
    fields: Sequence[str]
    limit: int
    one_table: bool
    total: int | None = None

    def pairs(self, inputs: _JoinInputs) -> DataFrame:
        """Return all matching pairs with their edit distances."""
        return self.measured(self._close_pairs(inputs))

    def measured(self, pairs: DataFrame) -> DataFrame:
        """Add the edit distance of each field and their sum."""
        distances = (
            f"bigint(if({field}_1 = {field}_2, 0, levenshtein({field}_1, {field}_2, {self.limit}))) AS {field}_distance"
            for field in self.fields
        )
        total = " + ".join(f"{field}_distance" for field in self.fields)
        return pairs.selectExpr("*", *distances).selectExpr(
            "*", f"{total} AS total_distance"
        )

    def direct(self, inputs: _JoinInputs) -> DataFrame:
        """Find matching pairs by pairwise comparison. Blocks must be small."""
        if self.one_table and self.block:
            return self._meet_earlier(inputs.left)
        return self._meet(
            inputs.map(lambda rows: rows.selectExpr("*", "0 AS _signature")),
            in_order=self.one_table,
        )

    def in_bounded_blocks(
        self, inputs: _JoinInputs, max_direct_size: int
    ) -> tuple[list[DataFrame], SkewedBlocks]:
        """Return the matching pairs from blocks that fit in one task, and the remaining oversized blocks."""
        skewed = SkewedBlocks(
            *inputs, self.block, max_direct_size, self._is_long(), SKETCHED_BLOCK_ROWS
        )
        if not skewed:
            return [self.direct(inputs)], skewed
        if not self.block:
            return [], skewed
        oversized = skewed.larger_than(self._most_sketched_rows())
        if skewed.are_many:
            return [self._sketched(inputs.map(oversized.outside))], oversized
        results = [self.direct(inputs.map(skewed.outside))]
        if oversized.rows < skewed.rows:
            results.append(
                self._sketched(
                    inputs.map(skewed.inside).map(oversized.outside),
                    skewed.rows - oversized.rows,
                )
            )
        return results, oversized

    def _close_pairs(self, inputs: _JoinInputs) -> DataFrame:
        """Find all matching pairs, choosing a strategy for each block by its size."""
        max_direct_size = DIRECT_BLOCK_SIZES[
            min(max(self.limit, 1), len(DIRECT_BLOCK_SIZES)) - 1
        ]
        results, oversized = self.in_bounded_blocks(inputs, max_direct_size)
        return union_all([*results, *self._scattered(inputs, oversized)])

    def _scattered(
        self, inputs: _JoinInputs, oversized: SkewedBlocks
    ) -> Iterator[DataFrame]:
        """Yield the matching pairs from blocks that are too large for one task."""
        if oversized:
            oversized_inputs = inputs.map(oversized.inside)
            if len(self.fields) == 1 or self._first_field_is_selective(
                oversized_inputs
            ):
                yield from self._by_signatures(oversized_inputs, oversized)
            else:
                yield self._field_by_field(oversized_inputs)

    def _most_edits(self) -> int:
        return self.limit * len(self.fields) if self.total is None else self.total

    def _most_sketched_rows(self) -> int:
        return (
            SKETCHED_BLOCK_ROWS // max(self._most_edits() // len(self.fields), 1) ** 2
        )

    def _meet_earlier(self, rows: DataFrame) -> DataFrame:
        """Match each row against the preceding rows in its small block. A self-join would fetch each row twice."""
        value_columns = rows.drop(*self.block).columns
        left_columns, right_columns = (
            [col(column).alias(f"{column}_{side}") for column in value_columns]
            for side in (1, 2)
        )
        # A hash sorts faster than strings but does not compress, so it is computed only after the shuffle.
        block_hash = expr(hash_sql(self.block))
        block_window = Window.partitionBy(block_hash, *self.block).orderBy(*self.fields)
        preceding_rows = collect_list(struct(*left_columns)).over(
            block_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        rows = (
            rows.filter(all_not_null(self.block))
            .repartition(block_hash)
            .withColumn("_earlier", preceding_rows)
        )
        pairs = rows.select(*self.block, inline("_earlier"), *right_columns)
        return pairs.filter(
            " AND ".join(
                [_pair_order_sql(self.fields), *map(self._is_close, self.fields)]
            )
        )

    def _sketched(self, inputs: _JoinInputs, row_count: int = 2**31 - 1) -> DataFrame:
        """Find matching pairs using bit sketches. Each block must fit in one task."""
        rows = inputs.left.selectExpr(
            "*", "true AS _is_left", f"{self.one_table} AS _is_right"
        )
        if not self.one_table:
            rows = union_all(
                [
                    rows,
                    inputs.right.selectExpr(
                        "*", "false AS _is_left", "true AS _is_right"
                    ),
                ]
            )
        side_columns = (
            f"{column}_{side}"
            for side, df in enumerate(inputs, 1)
            for column in df.columns
            if column not in self.block
        )
        return self._meet_by_sketch(rows, row_count).select(*self.block, *side_columns)

    def _meet_by_sketch(self, rows: DataFrame, row_count: int = 2**31 - 1) -> DataFrame:
        """Pair each ``_is_left`` row with every other matching ``_is_right`` row, using a single shuffle."""
        payload = rows.drop("_is_left", "_is_right")
        schema = ", ".join(
            f"{column}_{side} {dtype}"
            for side in (1, 2)
            for column, dtype in payload.dtypes
        )
        sketch_kwargs = {
            "fields": list(self.fields),
            "limit": self.limit,
            "total": self._most_edits(),
        }
        block_hash = expr(hash_sql(self.block))
        pairs = (
            rows.repartition(
                min(
                    get_parallelism(rows.sparkSession),
                    row_count // ROWS_WORTH_A_TASK + 1,
                ),
                block_hash,
            )
            .withColumn("_block", block_hash)
            .sortWithinPartitions("_block")
            .mapInArrow(
                partial(
                    sketches.plausible_pairs, columns=payload.columns, **sketch_kwargs
                ),
                schema,
            )
        )
        return self._with_one_block(pairs.filter(self._is_wanted(self.one_table)))

    def _is_long(self) -> str:
        """Return a SQL predicate: the first field, or a possible match, is too long for deletion signatures."""
        return f"length({self.fields[0]}) > {signatures.max_length_for_deletions(self.limit) - self.limit}"

    def _first_field_is_selective(self, inputs: _JoinInputs) -> bool:
        """Return whether the first field is selective enough within each block to be the only indexed field."""
        if not self.one_table:
            return False
        value_counts = inputs.left.groupBy(
            expr(hash_sql([*self.block, self.fields[0]]))
        ).count()
        weighted_avg_count, max_count = value_counts.selectExpr(
            "sum(power(count, 2)) / sum(count)", "max(count)"
        ).first()
        return weighted_avg_count <= SELECTIVE_VALUE_ROWS and max_count <= max(
            DIRECT_BLOCK_SIZES
        )

    def _by_signatures(
        self, inputs: _JoinInputs, oversized: SkewedBlocks
    ) -> Iterator[DataFrame]:
        """Join on the first field's deletion signatures, falling back to segment signatures for long strings."""
        field = self.fields[0]
        max_length = signatures.max_length_for_deletions(self.limit)
        short_inputs = inputs.map(
            lambda rows: rows.filter(f"length({field}) <= {max_length}")
        )
        short_inputs = short_inputs.map(
            lambda rows: spread(
                rows, field, *self.block, at_most=oversized.rows // ROWS_WORTH_A_TASK
            )
        )
        signature_inputs = short_inputs.map(
            lambda rows: signatures.deletions(rows, field, self.limit)
        )
        # Equal strings share all their signatures, so deduplicate by matching them only on the zero-deletion one.
        # Skip this predicate when equal strings cannot pair: both sides then need the same columns and reuse one shuffle.
        can_be_equal = not self.one_table or len(self.fields) > 1
        dedup_condition = (
            f"(_is_whole_1 OR {field}_1 <> {field}_2)" if can_be_equal else "true"
        )
        pairs = self._meet(signature_inputs, self.one_table, also=dedup_condition)
        yield pairs if self.limit <= 1 else pairs.distinct()

        if oversized.peak:
            long_inputs = inputs.map(lambda rows: rows.filter(self._is_long()))
            has_few_long_strings = oversized.peak <= max(DIRECT_BLOCK_SIZES)
            pairs = (
                self._meet(self._segments(long_inputs), self.one_table)
                if has_few_long_strings
                else self._among_many_long_texts(long_inputs)
            )
            yield pairs.filter(
                f"greatest(length({field}_1), length({field}_2)) > {max_length}"
            ).distinct()

    def _segments(self, inputs: _JoinInputs) -> _JoinInputs:
        probes = signatures.with_probe_signatures(
            inputs.left, self.fields[0], self.limit
        )
        return _JoinInputs(
            probes,
            signatures.with_segment_signatures(
                inputs.right, self.fields[0], self.limit
            ),
        )

    def _among_many_long_texts(self, inputs: _JoinInputs) -> DataFrame:
        """Find matching pairs in blocks that contain many long strings.

        Strings with a common affix would all collide on its segments, so they are compared with each
        other only after the affix is stripped.
        """
        field = self.fields[0]
        values = (
            inputs.left
            if inputs.left is inputs.right
            else union_all(df.select(*self.block, field) for df in inputs)
        )
        affixes = spool(
            find_common_affixes(values, self.block, field, max(DIRECT_BLOCK_SIZES))
        )
        inputs = inputs.map(
            lambda rows: materialize(with_affixes(rows, self.block, field, affixes))
        )

        join_keys = {
            "_signature": expr(hash_sql(["_signature", *self.block])),
            "_kind": expr("if(_head = '' AND _tail = '', 0, xxhash64(_head, _tail))"),
        }
        probes, indexed = self._segments(inputs).map(
            lambda rows: rows.withColumns(join_keys).drop("_head", "_tail")
        )
        index_keys = indexed.select(*join_keys).distinct()
        probes = skew_join(
            probes.withColumnRenamed("_kind", "_own_kind"), index_keys, ["_signature"]
        )
        tiles = replicate_to_tiles(
            probes.filter("_kind = 0 OR _kind <> _own_kind").drop("_own_kind"),
            indexed,
            list(join_keys),
        )
        salted = (
            rows.withColumn("_signature", xxhash64(*join_keys, "_tile")).drop(
                "_kind", "_tile"
            )
            for rows in tiles
        )
        pairs = self._meet(_JoinInputs(*salted), self.one_table, is_dense=True)
        return (
            pairs
            if affixes.isEmpty()
            else pairs.unionByName(self._without_affixes(inputs))
        )

    def _without_affixes(self, inputs: _JoinInputs) -> DataFrame:
        field = self.fields[0]
        prefix_col = f"_head{len(self.block)}"
        suffix_col = f"_tail{len(self.block)}"
        stripped_value = expr(
            f"substr({field}, length(_head) + 1, length({field}) - length(_head) - length(_tail))"
        )
        stripped = inputs.map(
            lambda rows: rows.filter("_head <> '' OR _tail <> ''").withColumn(
                field, stripped_value
            )
        )
        stripped = stripped.map(
            lambda rows: rows.withColumnsRenamed(
                {"_head": prefix_col, "_tail": suffix_col}
            )
        )
        pairs = replace(self, block=[*self.block, prefix_col, suffix_col])._close_pairs(
            stripped
        )
        restored = pairs.withColumns(
            {
                f"{field}_{side}": concat(prefix_col, f"{field}_{side}", suffix_col)
                for side in (1, 2)
            }
        )
        return self._oriented(restored.drop(prefix_col, suffix_col))

    def _field_by_field(self, inputs: _JoinInputs) -> DataFrame:
        """Match the first field's distinct values in each block, then join each pair's rows on the other fields.

        Rows with matching values are joined in the sub-block of the more frequent value. This avoids
        replicating a frequent value's rows, and each of its many rare misspellings is replicated to
        only a few sub-blocks.
        """
        field = self.fields[0]
        sub_block_col = f"_place{len(self.block)}"
        join_keys = [*self.block, field]
        value_counts = inputs.map(
            lambda rows: materialize(rows.groupBy(join_keys).count())
        )
        value_pairs = replace(self, fields=[field])._close_pairs(value_counts)
        remaining_join = _EditJoin(
            [*self.block, sub_block_col], self.fields[1:], self.limit, one_table=False
        )
        if self.one_table:
            rare_value, frequent_value = (
                f"if(count_1 <= count_2, {field}_{side}, {field}_{3 - side})"
                for side in (1, 2)
            )
            assignments = value_pairs.selectExpr(
                *self.block,
                f"{rare_value} AS {field}",
                f"{frequent_value} AS {sub_block_col}",
            )
            originals = inputs.left.withColumn(sub_block_col, col(field))
            replicas = materialize(skew_join(inputs.left, assignments, join_keys))
            pairs = remaining_join._with_hosts(replicas, originals)
            return self._oriented(
                pairs.filter(
                    f"{field}_1 <> {field}_2 OR {_pair_order_sql(self.fields)}"
                ).drop(sub_block_col)
            )

        sub_block_key = expr(
            f"if(count_1 <= count_2, '2' || {field}_2, '1' || {field}_1)"
        )
        value_pairs = materialize(value_pairs.withColumn(sub_block_col, sub_block_key))
        assignments = (
            value_pairs.select(
                *self.block, col(f"{field}_{side}").alias(field), sub_block_col
            ).distinct()
            for side in (1, 2)
        )
        replicated = (
            materialize(skew_join(rows, sub_blocks, join_keys))
            for rows, sub_blocks in zip(inputs, assignments, strict=True)
        )
        return remaining_join._close_pairs(_JoinInputs(*replicated)).drop(sub_block_col)

    def _with_hosts(self, replicas: DataFrame, originals: DataFrame) -> DataFrame:
        """Match ``replicas`` and ``originals`` (side 1) against ``originals`` (side 2).

        An original row is shuffled only once unless its block is oversized.
        """
        inputs = _JoinInputs(originals.unionByName(replicas), originals)
        oversized = SkewedBlocks(
            inputs.left,
            inputs.left,
            self.block,
            self._most_sketched_rows(),
            self._is_long(),
        )
        rows = originals.withColumn("_is_right", lit(True)).unionByName(
            replicas.withColumn("_is_right", lit(False))
        )
        pairs = self._meet_by_sketch(
            oversized.outside(rows).withColumn("_is_left", lit(True))
        )
        return union_all([pairs, *self._scattered(inputs, oversized)])

    def _oriented(self, pairs: DataFrame) -> DataFrame:
        return order_pair_sides(pairs, self.fields) if self.one_table else pairs

    def _is_close(self, field: str) -> str:
        """Return a SQL predicate that checks whether ``field`` is within the edit limit.

        The length difference is a lower bound on the distance. With a threshold, levenshtein runs in
        linear time and returns -1 when the threshold is exceeded.
        """
        left, right = f"{field}_1", f"{field}_2"
        length_filter = f"abs(length({left}) - length({right})) <= {self.limit}"
        return f"({left} = {right} OR ({length_filter} AND levenshtein({left}, {right}, {self.limit}) >= 0))"

    def _meet(
        self,
        inputs: _JoinInputs,
        in_order: bool,
        also: str = "true",
        is_dense: bool = False,
    ) -> DataFrame:
        """Join matching rows on block and signature.

        Never broadcast, because Spark's size estimates do not account for the exploded signatures.
        """
        join_key = expr(hash_sql(["_signature", *self.block]))
        inputs = inputs.map(lambda rows: rows.withColumn("_signature", join_key))
        left, right = (
            inputs.map(lambda rows: spread(rows, "_signature")) if is_dense else inputs
        )
        condition = (
            f"_signature_1 = _signature_2 AND {also} AND {self._is_wanted(in_order)}"
        )
        return self._with_one_block(
            add_side_suffix(left, 1).join(
                add_side_suffix(right, 2).hint("merge"), expr(condition)
            )
        )

    def _is_wanted(self, in_order: bool) -> str:
        # A single condition preserves evaluation order, with cheap predicates first. Block equality is written
        # as a range to keep it out of the join keys, so that rows are sorted by a single numeric key.
        predicates = [
            _pair_order_sql(self.fields) if in_order else "true",
            *map(self._is_close, self.fields),
            *(
                f"{column}_1 <= {column}_2 AND {column}_1 >= {column}_2"
                for column in self.block
            ),
        ]
        return " AND ".join(predicates)

    def _with_one_block(self, pairs: DataFrame) -> DataFrame:
        join_columns = {
            f"{column}_{side}"
            for column in ("_signature", "_is_whole", *self.block)
            for side in (1, 2)
        }
        side_columns = (
            column for column in pairs.columns if column not in join_columns
        )
        return pairs.selectExpr(
            *(f"{column}_1 AS {column}" for column in self.block), *side_columns
        )


def _pair_order_sql(fields: Sequence[str]) -> str:
    when_clauses = " ".join(
        f"WHEN {field}_1 <> {field}_2 THEN {field}_1 < {field}_2" for field in fields
    )
    return f"CASE {when_clauses} ELSE false END"
