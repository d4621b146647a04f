"""Repair conversations so that user and assistant turns alternate, after at most one system turn.

Turns are sorted once and split into bounded-length chunks, and each chunk is aligned by ``turn_alignment``. Most
conversations fit in one chunk. A chunk of a longer one needs to know which of its texts appeared earlier, and its
entry and exit states in the role pattern. Both are derived from small per-chunk summaries, the states by tree
reduction, so no task ever holds a long conversation. The result does not depend on the chunk boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from seqlytics.functions.arrays import collect_ordered, count_occurrences
from seqlytics.functions.numeric import or_zero, integer_divide
from seqlytics.llm.frames import stored
from seqlytics.llm.texts import to_list_array, positions_in_list, sanitize_text
from seqlytics.llm.turn_alignment import (
    END,
    START,
    INVALID_SYMBOL,
    SegmentRepair,
    find_best_alignment,
    chain,
    find_segment_repairs,
)
from seqlytics.operators import ordered
from seqlytics.operators.parallelism import shuffle_partition_count

TURNS_PER_CHUNK = 32
FAN_IN = 256
FAULT_TYPES = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\x0b\x0c\r"
_ROLES = {"u": "user", "a": "assistant"}
_CACHE_SIZE = 1 << 14

_ROUTES_SCHEMA = "array<struct<entry: int, exit: int, cost: bigint, via: array<int>>>"
_REPAIR_SCHEMA = "struct<cost: bigint, audit: string, steps: array<struct<edit: string, source: int, role: string>>>"


def _split_into_chunks(
    piece_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted turns into chunks. A batch's first and last conversations may continue in another batch."""
    for batch in filter(len, batches):
        conv_offsets = np.append(0, pc.run_end_encode(batch["conv_id"]).run_ends)
        offsets = np.append(
            np.flatnonzero(positions_in_list(conv_offsets) % piece_turns == 0),
            len(batch),
        )
        is_conv_boundary = np.isin(offsets, conv_offsets[1:-1])
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"].take(offsets[:-1]),
                "is_whole": is_conv_boundary[:-1] & is_conv_boundary[1:],
                "marks": to_list_array(batch["mark"], offsets),
                "contents": to_list_array(batch["content"], offsets),
            }
        )


def _build_chunks(turns: DataFrame, piece_turns: int) -> DataFrame:
    """Materialize chunks, numbered in order by ``piece``, with turn ``contents`` and compact metadata in ``marks``."""
    normalized = turns.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
        F.spark_partition_id().alias("salt"),
    )
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    metadata = F.struct(
        "turn",
        F.left("role", F.lit(1)).alias("initial"),
        F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))).alias(
            "digest"
        ),
        (last_char == "").alias("is_blank"),
        (~last_char.isin(*".!?")).alias("is_cut_off"),
    )
    content = F.struct("role", "text")
    sorted_df = normalized.orderBy(*normalized.columns).select(
        "conv_id", metadata.alias("mark"), content.alias("content")
    )
    dtypes = dict(sorted_df.dtypes)
    schema = "conv_id {conv_id}, is_whole boolean, marks array<{mark}>, contents array<{content}>".format(
        **dtypes
    )
    chunks = sorted_df.mapInArrow(partial(_split_into_chunks, piece_turns), schema)
    return stored(chunks.withColumn("piece", F.monotonically_increasing_id()))


def _with_symbols(chunks: DataFrame) -> DataFrame:
    """Add each turn's first fault and alignment symbol. ``fresh`` must list the digests not seen in earlier chunks."""

    def detect_fault(meta: Column, index: Column) -> Column:
        is_new = (
            F.array_position("marks.digest", meta["digest"]) > index
        ) & F.array_contains("fresh", meta["digest"])
        return (
            F.when(meta["is_blank"], "blank")
            .when(~is_new, "duplicate")
            .when(meta["is_cut_off"], "truncated")
        )

    def to_symbol(meta: Column, fault: Column) -> Column:
        role_code = F.when(meta["initial"].isin(*"sua"), meta["initial"]).otherwise("o")
        return (
            F.when(fault.isNull(), role_code)
            .when(fault == "truncated", F.upper(role_code))
            .otherwise(INVALID_SYMBOL)
        )

    with_faults = chunks.withColumn("faults", F.transform("marks", detect_fault))
    return with_faults.withColumn(
        "symbols", F.array_join(F.zip_with("marks", "faults", to_symbol), "")
    )


def _map_distinct(
    solve: Callable[[str], object], value: Column, return_type: str
) -> Column:
    """Apply ``solve`` to a string column with memoization. Values are expected to be short and highly repetitive."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def solve_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_solve = lru_cache(_CACHE_SIZE)(solve)
        for encoded in (batch.dictionary_encode() for batch in batches):
            yield pa.array(
                list(map(cached_solve, encoded.dictionary.to_pylist())), arrow_type
            ).take(encoded.indices)

    return solve_batches.asNondeterministic()(value)


def _solve_routes(problem: str) -> list[SegmentRepair]:
    is_first, is_last, symbols = problem.split(" ")
    return find_segment_repairs(symbols, is_first == "true", is_last == "true")


def _solve_repair(problem: str) -> tuple:
    """Return a chunk's repair cost and audit string, and each repaired turn's edit, source index and new role, if any."""
    entry_state, exit_state, symbols = problem.split(" ")
    cost, audit, roles = find_best_alignment(symbols, int(entry_state), int(exit_state))
    source_indices = accumulate((edit != "I" for edit in audit), initial=0)
    output_edits = [
        (edit, source) for edit, source in zip(audit, source_indices) if edit != "D"
    ]
    steps = [
        (
            edit,
            None if edit == "I" else source,
            None if edit == "K" else _ROLES[role_code],
        )
        for (edit, source), role_code in zip(output_edits, roles)
    ]
    return cost, audit, steps


def _resolve_boundary_states(
    nodes: DataFrame, max_segments: int, fan_in: int
) -> DataFrame:
    """Return the ``entry`` and ``exit`` states of the optimal repair for each segment of a ``conversation``.

    Each segment has a ``number`` in [0, ``max_segments``) and its ``routes``. The bottom-up pass chains ``fan_in``
    segments into one parent. The top-down pass reads the states between them from the route chosen for the parent.
    """
    if max_segments <= 1:
        return nodes.select(
            "conversation",
            "number",
            F.lit(START).alias("entry"),
            F.lit(END).alias("exit"),
        )
    arrow_type = to_arrow_type(DataType.fromDDL(_ROUTES_SCHEMA))

    @F.arrow_udf(_ROUTES_SCHEMA)
    def chain_routes(groups: pa.Array) -> pa.Array:
        parts = (
            [[SegmentRepair(**route) for route in routes] for routes in group.as_py()]
            for group in groups
        )
        return pa.array(list(map(chain, parts)), arrow_type)

    groups = nodes.groupBy(
        "conversation", integer_divide("number", fan_in).alias("parent")
    )
    parents = groups.agg(collect_ordered("routes", "number").alias("parts"))
    parents = stored(
        parents.select(
            "conversation",
            F.col("parent").alias("number"),
            chain_routes("parts").alias("routes"),
        )
    )
    resolved = parents.join(
        _resolve_boundary_states(parents, -(-max_segments // fan_in), fan_in),
        ["conversation", "number"],
    )
    via = F.expr(
        "filter(routes, route -> route.entry = entry AND route.exit = exit)[0].via"
    )
    children = resolved.withColumn("via", via).withColumn(
        "part", F.explode(F.expr("sequence(0, size(via) - 2)"))
    )
    return children.selectExpr(
        "conversation",
        f"number * {fan_in} + part AS number",
        "via[part] AS entry",
        "via[part + 1] AS exit",
    )


def _build_chunk_contexts(chunks: DataFrame, fan_in: int) -> DataFrame:
    """Return each partial chunk's first-seen digests (``fresh``), preceding turn (``before``) and boundary states."""
    # Wrap the id in a struct to make the join key null-safe.
    keyed = chunks.select(F.struct("conv_id").alias("conversation"), "piece", "marks")
    digests = keyed.select(
        "conversation", "piece", F.explode("marks.digest").alias("digest")
    )
    first_seen = digests.groupBy("conversation", "digest").agg(
        F.min("piece").alias("piece")
    )
    new_digests = first_seen.groupBy("piece").agg(
        F.collect_list("digest").alias("fresh")
    )
    enriched = keyed.join(new_digests, "piece", "left").withColumn(
        "fresh", F.coalesce("fresh", F.array())
    )
    numbered = ordered.split_by_range(enriched, ["conversation"], ["piece"]).add(
        place=ordered.row_number(),
        pieces=ordered.group_sum(F.lit(1)),
        before=ordered.lag(F.element_at("marks", -1)),
    )
    problem = F.concat_ws(" ", F.expr("place = 1"), F.expr("place = pieces"), "symbols")
    routes = _map_distinct(_solve_routes, problem, _ROUTES_SCHEMA)
    repartitioned = numbered.rows().repartition(
        shuffle_partition_count(chunks.sparkSession), "piece"
    )
    nodes = _with_symbols(repartitioned).withColumns(
        {"number": F.col("place") - 1, "routes": routes}
    )
    nodes = stored(
        nodes.select(
            "conversation", "number", "routes", "piece", "pieces", "fresh", "before"
        )
    )
    states = _resolve_boundary_states(
        nodes, nodes.agg(F.max("pieces")).first()[0] or 0, fan_in
    )
    return stored(
        nodes.join(states, ["conversation", "number"]).select(
            "piece", "fresh", "before", "entry", "exit"
        )
    )


def repair_conversations(
    turns: DataFrame, piece_turns: int = TURNS_PER_CHUNK, fan_in: int = FAN_IN
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` at minimum cost, and return them in chunks.

    Each chunk holds up to ``piece_turns`` input rows. Read them with ``get_repaired_turns`` or ``build_repair_report``.

    Only a turn's first fault counts: it is blank if it has only whitespace, a duplicate if its role and text appeared
    earlier in the conversation, and truncated unless it ends with '.', '!' or '?'. Blank turns and duplicates are
    deleted. Deleting costs 3, inserting an empty turn or changing a role costs 2, and keeping a truncated turn costs 1.

    Turns are sorted by number, nulls first, with ties broken by role and text. A null role or text is treated as empty,
    and rows with a null ``conv_id`` form one conversation. Repeated rows count as duplicates. Texts are compared in
    full at any length. Other columns are ignored regardless of name, and empty input produces no chunks.
    """
    chunks = _build_chunks(turns, piece_turns)
    default_context = {
        "fresh": F.col("marks.digest"),
        "entry": F.lit(START),
        "exit": F.lit(END),
    }
    whole_df = chunks.where("is_whole").withColumns(default_context)
    split_df = chunks.where("NOT is_whole")
    enriched = _with_symbols(
        split_df.join(_build_chunk_contexts(split_df, fan_in), "piece").unionByName(
            whole_df, allowMissingColumns=True
        )
    )
    repair = _map_distinct(
        _solve_repair, F.concat_ws(" ", "entry", "exit", "symbols"), _REPAIR_SCHEMA
    )
    return enriched.select(
        "conv_id",
        "piece",
        "before",
        "marks",
        "faults",
        "contents",
        repair.alias("repair"),
    )


def get_repaired_turns(chunks: DataFrame) -> DataFrame:
    """Return one row per repaired turn. ``piece`` and ``place`` define the order within a ``conv_id``.

    ``edit`` is K for a kept turn, R for one with a new role and I for an inserted one, which has a null
    ``source_turn`` and empty text.
    """

    def build_turn(step: Column) -> Column:
        source = F.get("contents", step["source"])
        return F.struct(
            F.coalesce(step["role"], source["role"]).alias("role"),
            F.coalesce(source["text"], F.lit("")).alias("text"),
            step["edit"].alias("edit"),
            F.get("marks", step["source"])["turn"].alias("source_turn"),
        )

    turns = chunks.select(
        "conv_id",
        "piece",
        F.posexplode(F.transform("repair.steps", build_turn)).alias("place", "turn"),
    )
    return turns.select("conv_id", "piece", "place", "turn.*")


def build_repair_report(chunks: DataFrame) -> DataFrame:
    """Return the fault counts and the repair ``cost`` and ``audit`` for each ``conv_id``.

    ``gaps`` counts the missing turn numbers between the minimum and maximum, and ``illegal`` counts invalid role
    transitions between adjacent turns. The audit is a single string with one or two letters per turn.
    """

    def count_adjacent_pairs(condition: str) -> Column:
        matches = F.expr(
            f"zip_with(array_prepend(marks, before), marks, (prior, own) -> {condition})"
        )
        return F.sum(F.size(F.filter(matches, lambda is_match: is_match)))

    distinct_turn_count = count_adjacent_pairs(
        "own.turn IS NOT NULL AND NOT own.turn <=> prior.turn"
    )
    span = (
        F.max(F.array_max("marks.turn")).cast("decimal(20)")
        - F.min(F.array_min("marks.turn"))
        + 1
    )
    return chunks.groupBy("conv_id").agg(
        or_zero(span - distinct_turn_count).try_cast("bigint").alias("gaps"),
        *(
            F.sum(count_occurrences("faults", fault)).alias(fault)
            for fault in FAULT_TYPES
        ),
        count_adjacent_pairs(
            "concat(prior.initial, own.initial) NOT IN ('su', 'ua', 'au')"
        ).alias("illegal"),
        F.sum("repair.cost").alias("cost"),
        F.array_join(collect_ordered("repair.audit", "piece"), "").alias("audit"),
    )


def _hash_transcript_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the SHA-256 of each conversation's sorted lines, which may span multiple batches."""
    current_id = hasher = None
    for batch in filter(len, batches):
        completed = []
        for conv_id, line in zip(
            batch["conv_id"].to_pylist(), batch["line"].to_numpy(zero_copy_only=False)
        ):
            if hasher and conv_id == current_id:
                hasher.update(b"\n" + line)
            else:
                completed += [(current_id, hasher.hexdigest())] if hasher else []
                current_id, hasher = conv_id, hashlib.sha256(line)
        row_type = pa.struct(
            {"conv_id": batch["conv_id"].type, "repaired_sha256": pa.string()}
        )
        yield pa.RecordBatch.from_struct_array(pa.array(completed, row_type))
    if hasher:
        yield pa.RecordBatch.from_struct_array(
            pa.array([(current_id, hasher.hexdigest())], row_type)
        )


def compute_transcript_digests(repaired: DataFrame) -> DataFrame:
    """Compute ``repaired_sha256`` over the ``role:text`` lines of each ``conv_id`` from ``get_repaired_turns``.

    SHA-256 cannot be parallelized, so each conversation streams through a single task, one batch at a time.
    """
    lines = repaired.select(
        "conv_id",
        "piece",
        "place",
        F.concat_ws(":", "role", "text").cast("binary").alias("line"),
    )
    sorted_lines = lines.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece", "place"
    )
    return sorted_lines.mapInArrow(
        _hash_transcript_lines,
        f"conv_id {dict(lines.dtypes)['conv_id']}, repaired_sha256 string",
    )
