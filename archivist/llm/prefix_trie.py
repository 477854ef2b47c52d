"""The trie of shared conversation openings, built as a burst trie across tasks.

A turn (role, text) is an identifier, a conversation the sequence of its
turns'. Equal conversations are merged first. All sequences start in one
container under the root. A container with too many turns bursts: the opening
that its sequences share becomes trie nodes, whose last one is the head of new
containers, one for each next turn. So each burst splits the container, even
if thousands of conversations share a long opening. The remaining containers
are sorted, and one pass over each yields its nodes. Last, the heads add up
what their containers found, from the deepest to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from archivist.llm.rows import stored

#: Turns below the head that a container may hold, unless it is a single sequence.
CONTAINER_TURNS = 50_000
#: Conversation ids that may share a chunk of a node's list: those with equal higher bits.
CHUNK_BITS = 12
#: Heads of up to so many containers are sent to every task.
BROADCAST_ROWS = 10_000
BATCH_NODES = 20_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODES = pa.schema([("container", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
_NODES_DDL = ("container binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
              "ends_sha256 string")


def _key(*parts: Column) -> Column:
    """A digest of 128 bits."""
    return F.unhex(F.substring(F.sha2(F.concat(*[p.cast("binary") for p in parts]), 256), 1, 32))


def turn_sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) of every conversation in `turns` (conv_id, turn, role, text).

    `turns` is an array of (id, words) in the order of `turn`, nulls first, and
    of role and text where that ties. Null roles and texts are empty; repeated
    rows are turns of their own. Rows without a conv_id form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # the role's length keeps it apart from the text
    turn = F.struct("turn", role.alias("role"), _key(F.octet_length(role).cast("string"), F.lit(":"), role, text).alias("id"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    return turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("all")).select(
        "conv_id", F.transform("all", lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words"))).alias("turns"))


def _end_digests(convs: DataFrame) -> DataFrame:
    """For each `seq`, the SHA-256 of its conversations' ids in order, with commas between them.

    Ids are joined in chunks before one task reads a sequence's chunks as a stream.
    """
    chunks = convs.where("conv_id is not null").groupBy("seq", F.shiftright("conv_id", CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest, done = None, None, []
        for batch in batches:
            for seq, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if seq == last:
                    digest.update(b"," + ids.encode())
                else:
                    done += [(last, digest.hexdigest())] if digest else []
                    last, digest = seq, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["seq", "ends"])
            done = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()], pa.string())], names=["seq", "ends"])

    return chunks.repartition("seq").sortWithinPartitions("seq", "chunk").select("seq", "ids").mapInArrow(digests, "seq binary, ends string")


def _distinct_sequences(sequences: DataFrame) -> DataFrame:
    """One row for each different sequence: ids, words, n, conv_id (the smallest) and ends.

    `words` starts with those of the root, which has none.
    """
    convs = stored(sequences.select("conv_id", "turns", _key(F.array_join(F.transform("turns.id", F.hex), "")).alias("seq")), "conversations")
    merged = convs.groupBy("seq").agg(F.first("turns").alias("turns"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    return merged.join(_end_digests(convs), "seq", "left").select(
        F.col("turns.id").alias("ids"), F.concat(F.array(F.lit(0).cast("long")), "turns.words").alias("words"), "n", "conv_id",
        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends"))


def container_nodes(top: int, parent: int | None, rows: Sequence[tuple]) -> Iterator[tuple]:
    """The nodes of one container in preorder, as the values of `_NODES` after the container.

    `top` is the depth of its first node and `parent` the id of the node above
    that. `rows` are (ids of the turns below the first node, words of the first
    node and of those turns, n, conv_id, ends), sorted.
    """
    depth, above, words = [top], [-1], [rows[0][1][0]]
    convs, least, children, leaves, saved, ends = [0], [None], [0], [0], [0], [NO_ENDS]
    path, last = [0], []  # path: the open nodes, from the top down
    for ids, row_words, n, conv, end in rows:
        shared, most = 0, min(len(ids), len(last))
        while shared < most and ids[shared] == last[shared]:
            shared += 1
        del path[shared + 1:]
        for k in range(shared + 1, len(ids) + 1):
            depth.append(top + k)
            above.append(path[-1])
            words.append(row_words[k])
            path.append(len(depth) - 1)
            for column, value in ((convs, 0), (least, None), (children, 0), (leaves, 0), (saved, 0), (ends, NO_ENDS)):
                column.append(value)
        convs[path[-1]], least[path[-1]], ends[path[-1]], last = n, conv, end, ids
    for k in range(len(depth) - 1, -1, -1):  # children come after their parents
        leaves[k] = leaves[k] or 1
        saved[k] += (convs[k] - 1) * words[k]
        up = above[k]
        if up >= 0:
            convs[up] += convs[k]
            children[up] += 1
            leaves[up] += leaves[k]
            saved[up] += saved[k]
            if least[up] is None or (least[k] is not None and least[k] < least[up]):
                least[up] = least[k]
    for k, up in enumerate(above):
        yield least[k], depth[k], parent if up < 0 else least[up], convs[k], children[k], leaves[k], saved[k], ends[k]


def _sweep(containers: DataFrame) -> DataFrame:
    """The nodes of all containers; a container is bounded, and lies in one task."""
    def batch_of(nodes: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*nodes), _NODES)], schema=_NODES)

    def containers_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, list]]:
        now, rows = None, []
        for batch in batches:
            for key, top, parent, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if now and key != now[0]:
                    yield now, rows
                    rows = []
                now = key, top, parent
                rows.append(row)
        if now:
            yield now, rows

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (key, top, parent), rows in containers_of(batches):
            for node in container_nodes(top, parent, rows):
                out.append((key, *node))
                if len(out) == BATCH_NODES:
                    yield batch_of(out)
                    out = []
        if out:
            yield batch_of(out)

    columns = ["container", "top", "parent", "ids", "words", "n", "conv_id", "ends"]
    return containers.select(*columns).repartition("container").sortWithinPartitions("container", "ids").mapInArrow(run, _NODES_DDL)


def _near(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _shared(first: Column, last: Column) -> Column:
    """How many turns two sequences have in common at the start; all between them in sort order share those too."""
    differ = F.array_position(F.zip_with(first, last, lambda a, b: ~a.eqNullSafe(b)), True)
    return F.when(differ > 0, differ - 1).otherwise(F.size(first)).cast("int")


def _burst(rows: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Heads of the `large` containers, and the sequences below them in new containers.

    A head is the opening that its container's sequences share: from the node
    of depth `top` down to the last one, `shared` turns below.
    """
    inside = rows.join(_near(large), "container")
    heads = inside.groupBy("container", "head", "top", "parent").agg(
        _shared(F.min("ids"), F.max("ids")).alias("shared"), F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.min_by(F.struct("words", "ends"), F.size("ids")).alias("shortest"))
    ends = F.when(F.size("shortest.words") == F.col("shared") + 1, F.col("shortest.ends")).otherwise(F.lit(NO_ENDS))
    heads = stored(heads.select("container", "head", "top", "parent", "shared", "n_convs", "conv_id",
                                F.slice("shortest.words", F.lit(1), F.col("shared") + 1).alias("words"), ends.alias("ends")), "heads")
    known = heads.select("container", "shared", F.col("conv_id").alias("_conv"))
    below = rows.join(_near(known), "container").where(F.size("ids") > F.col("shared"))
    rest = F.col("shared") + 2
    return heads, below.select(
        _key(F.col("container"), F.get("ids", F.col("shared"))).alias("container"), F.col("container").alias("head"),
        (F.col("top") + F.col("shared") + 1).alias("top"), F.col("_conv").alias("parent"), F.slice("ids", rest, F.size("ids")).alias("ids"),
        F.slice("words", rest, F.size("words")).alias("words"), "n", "conv_id", "ends")


def _opening_nodes(heads: DataFrame) -> DataFrame:
    """The nodes of the shared openings: a chain for each head, under whose last node hang `children` containers."""
    chain = heads.select("container", "top", "parent", "shared", "n_convs", "conv_id", "ends", "children", "leaves", "saved",
                         F.posexplode("words").alias("at", "own_words"))
    words = F.sum("own_words").over(Window.partitionBy("container").orderBy(F.desc("at")))
    last = F.col("at") == F.col("shared")
    return chain.select(
        "conv_id", (F.col("top") + F.col("at")).cast("long").alias("depth"), F.when(F.col("at") == 0, F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(last, F.col("children")).otherwise(1).cast("long").alias("n_children"), F.col("leaves").alias("n_leaves"),
        (F.col("saved") + (F.col("n_convs") - 1) * words).alias("saved_tokens"), F.when(last, F.col("ends")).otherwise(F.lit(NO_ENDS)).alias("ends_sha256"))


def prefix_trie(sequences: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row for each different opening of the conversations in `sequences` (see `turn_sequences`).

    Columns: conv_id (smallest conversation with this opening), depth,
    parent_conv_id, n_convs, n_children, then for the subtree n_leaves and
    saved_tokens (words that a prefix cache would not read again), and
    ends_sha256 (digest of the ids of the conversations that end here). The
    root has depth 0 and no parent. Conversations without turns end at the
    root. A null id counts as a conversation, but is in no list and never the
    smallest. An empty table has no nodes.
    """
    rows = _distinct_sequences(sequences).select(
        F.lit(b"").alias("container"), F.lit(None).cast("binary").alias("head"), F.lit(0).alias("top"), F.lit(None).cast("long").alias("parent"), "*")
    rows, ready, bursts = stored(rows, "containers"), [], []
    while True:
        sizes = rows.groupBy("container").agg(F.sum(F.size("words")).alias("turns"), F.count(F.lit(1)).alias("sequences"))
        large = stored(sizes.where((F.col("turns") > container_turns) & (F.col("sequences") > 1)).select("container"), "large")
        if large.isEmpty():
            ready.append(rows)
            break
        ready.append(rows.join(_near(large), "container", "left_anti"))
        heads, rows = _burst(rows, large)
        rows = stored(rows, "containers")
        bursts.append(heads)

    waiting = reduce(DataFrame.unionByName, ready)
    nodes = stored(_sweep(waiting), "nodes")
    tops = waiting.select("container", "head", "top").distinct()
    tops = nodes.join(tops, "container").where(F.col("depth") == F.col("top")).select(
        "head", F.lit(1).alias("children"), F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"))
    nodes = nodes.drop("container")
    for heads in reversed(bursts):
        sums = tops.groupBy(F.col("head").alias("_head")).agg(*[F.sum(c).alias(c) for c in ("children", "leaves", "saved")])
        done = stored(heads.join(sums, F.col("container") == F.col("_head")), "heads")
        nodes = nodes.unionByName(_opening_nodes(done))
        words = F.aggregate("words", F.lit(0).cast("long"), lambda a, b: a + b)
        upper = done.select("head", F.lit(1).alias("children"), "leaves", (F.col("saved") + (F.col("n_convs") - 1) * words).alias("saved"))
        tops = tops.unionByName(upper)
    return nodes
