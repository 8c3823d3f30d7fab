"""The prefix tree of conversations, for training on shared beginnings only once.

Distinct conversations are sorted and cut into shards of neighbours, so a shard
has whole branches, however many conversations begin alike. Each shard numbers
its turns densely and packs its tree into a double array: the child of a node
for turn t lies at BASE[node] + t, and CHECK holds its parent. Only nodes on a
cut belong to several shards; their parts are merged in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinlake.llm.tables import saved

#: Turns of distinct conversations in a shard.
SHARD = 500_000
#: Range of conv_ids that are listed in one piece.
LISTED = 8192


class DoubleArray:
    """A tree with integer labels on its edges; the root is node 0."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0], self.end = 0, 1
        self.random = np.random.default_rng(9)

    def _extend(self, end: int) -> None:
        if end > len(self.check):
            more = max(end, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])
        self.end = end

    def _free(self, n: int) -> np.ndarray:
        """``n`` unused places: holes if there are enough asked for to look for them, then the end."""
        holes = np.flatnonzero(self.check[: self.end] < 0)[:n] if 64 * n > self.end else np.zeros(0, np.int64)
        new = np.arange(self.end, self.end + n - len(holes))
        self._extend(self.end + len(new))
        return np.concatenate([holes, new])

    def _branch(self, node: int, labels: np.ndarray) -> None:
        """Place several children where all find a hole, or at the end after a few trials."""
        offsets = labels - labels[0]
        for start in self.random.integers(1, max(self.end - int(offsets[-1]), 2), 16):
            places = start + offsets
            if places[-1] < self.end and (self.check[places] < 0).all():
                break
        else:
            places = self.end + offsets
            self._extend(int(places[-1]) + 1)
        self.base[node] = places[0] - labels[0]
        self.check[places] = node

    def add_children(self, nodes: np.ndarray, labels: np.ndarray) -> None:
        """Children of nodes that have none yet; the distinct pairs come sorted."""
        starts = np.flatnonzero(np.diff(nodes, prepend=-1))
        counts = np.diff(starts, append=len(nodes))
        for i, n in zip(starts[counts > 1], counts[counts > 1]):
            self._branch(int(nodes[i]), labels[i : i + n])
        single = starts[counts == 1]
        if len(single):
            places = self._free(len(single))
            self.base[nodes[single]] = places - labels[single]
            self.check[places] = nodes[single]

    def step(self, nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The child of each node for its label, or -1."""
        places = self.base[nodes] + labels
        known = (places > 0) & (places < self.end)
        places = np.where(known, places, 0)
        return np.where(known & (self.check[places] == nodes), places, -1)


def turn_levels(labels: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, the sequences that go on there and their labels; sequences lie one after another."""
    starts = np.cumsum(lengths) - lengths
    going = np.arange(len(lengths))
    for depth in range(int(lengths.max(initial=0))):
        going = going[lengths[going] > depth]
        yield going, labels[starts[going] + depth]


def double_array(turns: np.ndarray, lengths: np.ndarray) -> tuple[DoubleArray, np.ndarray]:
    """The tree of all prefixes of sequences of turns (numbers from 0), and the label of each turn.

    Turns are labelled as they come up in the tree, level by level, so that
    siblings have labels close to each other and fit into a short stretch.
    """
    trie, at = DoubleArray(), np.zeros(len(lengths), np.int64)
    known, span = 0, int(turns.max(initial=0)) + 1
    labels = np.full(span, -1, np.int64)
    for going, here in turn_levels(turns, lengths):
        nodes, here_once = np.divmod(np.unique(at[going] * span + here), span)
        new, first = np.unique(here_once[labels[here_once] < 0], return_index=True)
        labels[new[np.argsort(first)]] = np.arange(known, known + len(new))
        known += len(new)
        order = np.lexsort((labels[here_once], nodes))
        trie.add_children(nodes[order], labels[here_once[order]])
        at[going] = trie.step(at[going], labels[here])
    return trie, labels


NODES = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard; those on a cut have a key, and so have the parents on it.

    ``above`` and ``below`` count the nodes that a sequence shares with the
    shard before and after. Each shard counts a node's own text, its children
    and leaves only if no shard before it has them, so that sums are right.
    """
    seq = shard["seq"].combine_chunks()
    lengths = seq.value_lengths().to_numpy()
    turns = seq.flatten()
    coded = turns.dictionary_encode()
    trie, labels = double_array(coded.indices.to_numpy().astype(np.int64), lengths)
    turn_chars = np.zeros(len(labels), np.int64)
    turn_chars[labels[: len(coded.dictionary)]] = [int.from_bytes(t[16:], "big") for t in coded.dictionary.to_pylist()]
    labels = labels[coded.indices.to_numpy()]

    size, at = trie.end, np.zeros(len(lengths), np.int64)
    count, first, above, below = (shard[c].to_numpy() for c in ("n", "first", "above", "below"))
    n_convs, least, level, chars = np.zeros(size, np.int64), np.full(size, 2**63 - 1), np.zeros(size, np.int64), np.zeros(size, np.int64)
    old, later = np.zeros(size, bool), np.zeros(size, bool)
    n_convs[0], least[0], old[0], later[0] = count.sum(), first.min(), (above > 0).any(), (below > 0).any()
    for d, (going, labels_here) in enumerate(turn_levels(labels, lengths), 1):
        at[going] = now = trie.step(at[going], labels_here)
        np.add.at(n_convs, now, count[going])
        np.minimum.at(least, now, first[going])
        level[now], chars[now] = d, turn_chars[labels_here]
        old[now[above[going] > d]] = True
        later[now[below[going] > d]] = True

    nodes = np.flatnonzero(trie.check[:size] >= 0)
    nodes = nodes[np.argsort(level[nodes], kind="stable")]
    parent, children, has_child = trie.check, np.zeros(size, np.int64), np.zeros(size, bool)
    np.add.at(children, parent[nodes[1:]], ~old[nodes[1:]])
    has_child[parent[nodes[1:]]] = True
    leaves = (~has_child & ~later).astype(np.int64)
    saved_tokens = (n_convs - ~old) * chars
    for start in np.flatnonzero(np.diff(level[nodes], prepend=-1))[:0:-1]:
        here = nodes[start : np.searchsorted(level[nodes], level[nodes[start]], "right")]
        np.add.at(leaves, parent[here], leaves[here])
        np.add.at(saved_tokens, parent[here], saved_tokens[here])

    keys: dict[int, bytes] = {0: b""}
    for row in np.flatnonzero((above > 1) | (below > 1)):
        node, name, start = np.zeros(1, np.int64), hashlib.blake2b(digest_size=16), int(lengths[:row].sum())
        for i in range(start, start + max(above[row], below[row]) - 1):
            node = trie.step(node, labels[i : i + 1])
            name.update(turns[i].as_py())
            keys[int(node[0])] = name.digest()
    up = parent[nodes]
    up_shared = np.isin(up, list(keys))
    ends = np.full(size, -1, np.int64)
    ends[at] = np.arange(len(at))
    ends = ends[nodes]
    own = [pa.array([keys.get(n) for n in nodes.tolist()], pa.binary()), pa.array([keys.get(n) if n or d else None for n, d in zip(up.tolist(), level[nodes].tolist())], pa.binary())]
    numbers = [least[nodes], level[nodes], pa.array(least[up], mask=up_shared), n_convs[nodes], children[nodes], leaves[nodes], saved_tokens[nodes]]
    sha = shard["ends"].combine_chunks().take(pa.array(ends, mask=ends < 0))
    return pa.table([*own, *map(pa.array, numbers), sha], [f.split()[0] for f in NODES.split(", ")])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence: (seq, first, n, ends), from rows sorted by sequence and conv_id."""

    def out(seqs: pa.Array, rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        first, n, ends = zip(*rows)
        return pa.RecordBatch.from_arrays([seqs, pa.array(first, pa.int64()), pa.array(n, pa.int64()), pa.array(ends)], ["seq", "first", "n", "ends"])

    name, seq = None, None
    for batch in batches:
        done, last = [], []
        for i, (a, b, low, count, ids) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("a", "b", "low", "count", "ids")))):
            if (a, b) != name:
                if name is not None:
                    done.append((first, n, sha.hexdigest()))
                    last.append(i)
                name, first, n, sha = (a, b), low, 0, hashlib.sha256()
            else:
                sha.update(b",")
            sha.update(ids.encode())
            n += count
        seqs = batch.column("seq")
        seqs = pa.concat_arrays([seqs.slice(0, 1) if seq is None else seq, seqs])
        if done:
            yield out(seqs.take(pa.array(last)), done)
        seq = seqs.slice(len(seqs) - 1)
    if name is not None:
        yield out(seq, [(first, n, sha.hexdigest())])


def _common(a: Column, b: Column) -> Column:
    """One more than the number of turns with which both begin; 0 if one is null."""
    both = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    length = F.array_position(F.concat(both, F.array(F.lit(False))), False)
    return F.coalesce(length, F.lit(0)).cast("int")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct beginnings of conversations, with what sharing them saves.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are in the order of ``turn``, nulls first; a null role or text counts
    as empty, and turns without a conv_id are left out. ``conversations`` may
    name conv_ids without turns. A node stands for the conversations that begin
    with the same turns; the root stands for all.

    Returns, per node, conv_id (its smallest conversation) and depth (turns),
    parent_conv_id, n_convs, n_children, n_leaves (nodes below it, or itself,
    without children), saved_tokens (characters that need not be repeated, in
    it and below) and ends_sha256 (SHA-256 of the comma-separated conv_ids that
    end there). Without conversations there are no nodes. A task holds at
    least one conversation, with 20 bytes a turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    # A turn is known by a digest and the length of its text.
    key = F.unhex(F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0")))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", key.alias("key")).alias("turn"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.union(named.withColumn("turn", F.lit(None).cast(rows.schema["turn"].dataType)))
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    gathered = gathered.select("conv_id", F.transform("turns", lambda t: t.key).alias("seq"))

    listed = gathered.groupBy("seq", F.floor(F.col("conv_id") / LISTED).alias("range")).agg(
        F.min("conv_id").alias("low"), F.count("*").alias("count"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    listed = listed.select("seq", F.xxhash64("seq").alias("a"), F.xxhash64(F.lit(1), "seq").alias("b"), "low", "count", "ids")
    listed = listed.repartition("a", "b").sortWithinPartitions("a", "b", "low")
    distinct = saved(listed.mapInArrow(_listed, "seq array<binary>, first long, n long, ends string"), "conversations")

    shards = -(-(distinct.agg(F.sum(F.size("seq"))).first()[0] or 1) // SHARD)
    shards = saved(distinct.repartitionByRange(shards, "seq").withColumn("shard", F.spark_partition_id()), "shards")
    cuts = shards.groupBy("shard").agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
    order = Window.orderBy("shard")
    cuts = cuts.select("shard", "low", "high", _common(F.lag("high").over(order), F.col("low")).alias("above"), _common(F.col("high"), F.lead("low").over(order)).alias("below"))
    edges = [F.when(F.col("seq") == F.col(end), F.col(c)).otherwise(0).alias(c) for end, c in (("low", "above"), ("high", "below"))]
    nodes = shards.join(cuts, "shard").select("shard", "seq", "first", "n", "ends", *edges)
    nodes = saved(nodes.groupBy("shard").applyInArrow(_shard_nodes, NODES), "nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("key is not null").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.max("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"),
    )
    shared = saved(shared, "shared_nodes")
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    whole = nodes.where("key is null").union(shared.select(*nodes.columns)).join(parents, "parent_key", "left")
    return whole.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
