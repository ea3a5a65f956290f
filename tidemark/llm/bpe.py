"""Byte-pair encoding and decoding of whole texts with a published word-level vocabulary.

The vocabulary file (the ``tokenizers`` library's JSON format) says how text is normalised, split
into pieces and merged.  Words repeat, so each task encodes every distinct word once, and all pieces
that a batch adds are merged together: those of equal length stand side by side in an array, and each
step does the next merge of every one.  Very long pieces are laid end to end instead; an index maps
each mergeable pair to all its positions, and merge ranks are applied in ascending order to whole
position lists at a time.  The ids equal those of the library.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

VOCABULARY = "word_bpe_49k.json"
#: A task forgets its words beyond so many bytes, and takes so many characters of text at a time.
CACHED_BYTES = 100_000_000
GROUP_CHARS = 3_000_000
#: What Python needs for a word and its ids beside their contents.
WORD_BYTES = 200
#: Pieces of more bytes are merged by an index of their pairs: side by side, their cost grows with the square.
SIDE_BY_SIDE = 64


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default that of ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class PairIndex:
    """Positions of every mergeable pair, by merge rank."""

    def __init__(self) -> None:
        self._lists: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        begin = 0
        for end in [*cuts.tolist(), len(ranks)]:
            if end > begin:
                rank = int(ranks[begin])
                if rank not in self._lists:
                    self._lists[rank] = []
                    heapq.heappush(self._ranks, rank)
                self._lists[rank].append(positions[begin:end])
            begin = end

    def lowest(self) -> tuple[int, np.ndarray] | None:
        """Take the lowest rank and its positions, in order."""
        if not self._ranks:
            return None
        rank = heapq.heappop(self._ranks)
        found = self._lists.pop(rank)
        return rank, np.unique(np.concatenate(found)) if len(found) > 1 else np.sort(found[0])


def _expand(chosen: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the ``chosen`` entries end to end, and where each one's ids end.

    ``ids`` holds those of all entries end to end; ``ends`` says where each entry's end.
    """
    sizes = np.diff(ends, prepend=0)
    taken = sizes[chosen]
    stops = np.cumsum(taken)
    shift = (ends - sizes)[chosen] - (stops - taken)
    return ids[np.repeat(shift, taken) + np.arange(taken.sum())], stops


class WordBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        letters = _byte_letters()
        self._inner = np.array([vocab[x] for x in letters], np.int32)
        self._final = np.array([vocab[x + suffix] for x in letters], np.int32)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._size = len(vocab) + 1
        keys = np.array([vocab[a] * self._size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._key_ranks = keys[order], order.astype(np.int32)
        self._none = np.int32(len(pairs))
        self._made = np.array([*(vocab[a + b] for a, b in pairs), -1], np.int32)
        # Ranks of a piece's first pairs, by byte; the second one's is 256 more where it ends the piece.
        self._byte_ranks = self._rank(self._inner[:, None], np.concatenate([self._inner, self._final])[None])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = regex.compile("|".join(map(regex.escape, self._special)) or "(?!)")
        self._pieces = regex.compile("\n|" + spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.tokens = {i: t for t, i in {**vocab, **self._special}.items()}
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self._size + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._key_ranks[at], self._none)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces end to end, and where each piece's ids end."""
        raw = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        long = np.flatnonzero(sizes > SIDE_BY_SIDE)
        merged = [*self._merge_side_by_side(raw, sizes)]
        if len(long):
            ids, ends = self._merge_by_index([raw[i] for i in long], sizes[long])
            merged += [(long[i:i + 1], part[:, None]) for i, part in enumerate(np.split(ids, ends[:-1]))]
        counts = np.zeros(len(raw), np.int64)
        for rows, symbols in merged:
            counts[rows] = len(symbols)
        ends = np.cumsum(counts)
        begins = ends - counts
        found = np.zeros(counts.sum(), np.int32)
        for rows, symbols in merged:
            found[begins[rows] + np.arange(len(symbols))[:, None]] = symbols
        return found, ends

    def _merge_side_by_side(self, raw: list[bytes], sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the pieces that are not too long; gives numbers of pieces with their ids, a column for each.

        A merge makes a piece one symbol shorter, so it then joins the pieces that had that length from the start.
        """
        data = np.frombuffer(b"".join(raw), np.uint8)
        begins = np.cumsum(sizes) - sizes
        most = int(sizes[sizes <= SIDE_BY_SIDE].max(initial=0))
        rows = np.zeros(0, np.int64)
        symbols, ranks = np.zeros((most, 0), np.int32), np.zeros((max(most - 1, 0), 0), np.int32)
        for size in range(most, 0, -1):
            place = np.arange(size, dtype=np.int32)[:, None]
            fresh = np.flatnonzero(sizes == size)
            letters = data[begins[fresh] + place].astype(np.int32)
            added = self._inner[letters]
            added[-1] = self._final[letters[-1]]
            second = letters[1:].copy()
            second[-1:] += 256
            rows = np.concatenate([rows, fresh])
            symbols = np.concatenate([symbols, added], 1)
            ranks = np.concatenate([ranks, self._byte_ranks[letters[:-1], second]], 1)
            if size == 1:
                yield rows, symbols
                break
            # The lowest rank comes first, and of equal ones the leftmost.
            lowest, at = np.divmod((ranks.astype(np.int64) * size + place[:-1]).min(0), size)
            more = lowest < self._none
            yield rows[~more], symbols[:, ~more]
            rows, symbols, ranks, at = rows[more], symbols[:, more], ranks[:, more], at[more]
            made = self._made[lowest[more]]
            symbols = np.where(place[:-1] > at, symbols[1:], symbols[:-1])
            symbols[at, np.arange(len(at))] = made
            ranks = np.where(place[:-2] >= at, ranks[1:], ranks[:-1])
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < size - 2)
            ranks[at[left] - 1, left] = self._rank(symbols[at[left] - 1, left], made[left])
            ranks[at[right], right] = self._rank(made[right], symbols[at[right] + 1, right])

    def _merge_by_index(self, raw: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces end to end, merged together, and where each piece's ids end."""
        data = np.frombuffer(b"".join(raw), np.uint8)
        n = len(data)
        ends = np.cumsum(sizes)
        piece = np.repeat(np.arange(len(raw), dtype=np.int32), sizes)
        symbol = self._inner[data]
        symbol[ends - 1] = self._final[data[ends - 1]]
        after = np.arange(1, n + 1, dtype=np.int32)
        after[ends - 1] = -1
        before = np.arange(-1, n - 1, dtype=np.int32)
        before[ends - sizes] = -1
        current = np.full(n, self._none, np.int32)
        live = np.ones(n, bool)
        index = PairIndex()

        def refresh(at: np.ndarray) -> None:
            second = after[at]
            paired = second >= 0
            current[at] = self._none
            at, second = at[paired], second[paired]
            ranks = self._rank(symbol[at], symbol[second])
            current[at] = ranks
            known = ranks < self._none
            if known.any():
                index.add(ranks[known], at[known])

        refresh(np.arange(n, dtype=np.int32))
        while (lowest := index.lowest()) is not None:
            rank, at = lowest
            made = self._made[rank]
            at = at[self._made[current[at]] == made]
            if not len(at):
                continue
            # One merge a piece at a time, the leftmost: what it creates may rank lower than the rest.
            first = np.ones(len(at), bool)
            first[1:] = piece[at[1:]] != piece[at[:-1]]
            if not first.all():
                rest = at[~first]
                index.add(np.full(len(rest), rank, np.int32), rest)
                at = at[first]
            gone = after[at]
            follows = after[gone]
            symbol[at] = made
            live[gone] = False
            current[gone] = self._none
            after[at] = follows
            linked = follows >= 0
            before[follows[linked]] = at[linked]
            left = before[at]
            refresh(np.concatenate([at, left[left >= 0]]))
        return symbol[live], np.cumsum(np.bincount(piece[live], minlength=len(raw)))

    def _normal(self, text: str | None) -> str:
        """The text's normalised words, parted by spaces; a special token is a newline and its id."""
        parts: list[str] = []
        at = 0
        text = text or ""
        for m in [*self._special_pattern.finditer(text), None]:
            part = unicodedata.normalize("NFC", text[at:m.start()] if m else text[at:] if at else text)
            # Lower case letter by letter: a final sigma stays an ordinary one.
            parts.append(part.replace("Σ", "σ").lower().replace("\n", " "))
            if m:
                parts.append(f"\n{self._special[m[0]]}")
                at = m.end()
        return " ".join(parts)

    def learn(self, words: list[str]) -> None:
        """Encode the words that are not known yet; all differ."""
        known = self._known
        if self._known_bytes > CACHED_BYTES:
            known.clear()
            self._known_bytes = 0
        if not known:
            known.update({f"\n{i}": np.int32(i).tobytes() for i in self._special.values()})
        new = [w for w in words if w not in known]
        if not new:
            return
        # Pieces never hold white space, so a newline tells where each word ends.
        parts = pa.array(self._pieces.findall("\n".join([*new, ""])), pa.string()).dictionary_encode()
        pieces = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        newline = pieces.index("\n")
        pieces[newline] = ""
        chosen = parts.indices.to_numpy()
        ids, ends = _expand(chosen, *self.encode_pieces(pieces))
        data = ids.tobytes()
        stops = (ends[chosen == newline] * ids.itemsize).tolist()
        known.update(zip(new, [data[a:b] for a, b in zip([0, *stops], stops, strict=False)], strict=True))
        self._known_bytes += WORD_BYTES * len(new) + sum(map(len, new)) + len(data)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        # Pieces never hold white space, so words between spaces or newlines encode on their own.
        group: list[str] = []
        size = 0
        for text in [*texts, ...]:
            if group and (text is ... or size > GROUP_CHARS):
                yield from self._encode_group(group)
                group, size = [], 0
            if text is not ...:
                group.append(self._normal(text))
                size += len(text or "")

    def _encode_group(self, texts: list[str]) -> list[np.ndarray]:
        parted = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        words = parted.values.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(distinct)
        found = [self._known[w] for w in distinct]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) // 4
        ids, stops = _expand(words.indices.to_numpy(), np.frombuffer(b"".join(found), np.int32), ends)
        return np.split(ids, stops[parted.offsets.to_numpy()[1:-1] - 1])

    def decode(self, ids: list[int]) -> str:
        """The text the library's decoder gives: tokens joined by spaces, unknown ids left out."""
        return " ".join([t for t in map(self.tokens.get, ids) if t is not None])


_loaded: dict[int, WordBpe] = {}


def shared_encoder(vocabulary: str) -> WordBpe:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    key = hash(vocabulary)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordBpe(vocabulary)
    return _loaded[key]


def _append(df: DataFrame, name: str, kind: T.DataType, source: str, make) -> DataFrame:
    """``df`` with a column computed from ``source`` in each Arrow batch, in place of any of that name."""
    kept = [c for c in df.columns if c != name]
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, make(batch.column(batch.schema.get_field_index(source)))],
                                             names=[*kept, name])
    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, text: str = "text", ids: str = "ids", vocabulary: str | None = None) -> DataFrame:
    """Add column ``ids`` (array of int): the token ids of the whole text.

    A null or empty text has an empty list.  A column already named ``ids`` is replaced; all other
    columns and repeated rows stay.  ``vocabulary`` is the file's text (see ``read_vocabulary``).
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())

    def make(column: pa.Array) -> pa.Array:
        found = list(shared_encoder(shared.value).encode(column.to_pylist()))
        offsets = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))
    return _append(docs, ids, T.ArrayType(T.IntegerType(), True), text, make)


def decode(encoded: DataFrame, ids: str = "ids", text: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """Add column ``text``: the decoded form of an ``ids`` column; null or empty lists give empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())

    def make(column: pa.Array) -> pa.Array:
        bpe = shared_encoder(shared.value)
        # One text's ids at a time: a Python number for every id of a batch would take much memory.
        return pa.array([bpe.decode(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else []) for x in column], pa.string())
    return _append(encoded, text, T.StringType(), ids, make)


def encode_each(docs: DataFrame, schema: str, describe: Callable[[np.ndarray, str], tuple], text: str = "text",
                vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every text in one step and keep only what ``describe(ids, decoded)`` makes of it.

    ``schema`` (such as ``"n long, head string"``) names the added columns, which replace any of those names; the
    tokens themselves never leave the task.  Null texts count as empty; repeated rows and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    added = T.StructType.fromDDL(schema)
    kept = [c for c in docs.columns if c not in added.names]
    result = T.StructType([*(docs.schema[c] for c in kept), *added])
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_encoder(shared.value)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            rows = [describe(ids, bpe.decode(ids.tolist())) for ids in bpe.encode(texts)]
            made = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(arrow.types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in kept), *made], names=result.names)
    return docs.mapInArrow(run, result)
