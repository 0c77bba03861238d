"""SentencePiece encoding with the n best segmentations, and decoding.

Every text is cut where no piece can cross (before a run of spaces, around line ends). For each
distinct chunk a forward Viterbi pass over the lattice of its pieces gives the best score up to each
place. These scores are exact, so an A* search backwards from the chunk's end, which adds them to
what it has collected, yields segmentations strictly in order of their score.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import count, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.runtime import whole_text, with_workers

SPACE = "▁"
#: Scores are whole millionths of a natural logarithm, so that sums are exact and ties are real.
UNIT = 1_000_000
#: Penalty of a character that no piece covers, on top of the lowest score; it is written as bytes.
UNKNOWN = 10 * UNIT
#: Texts of about so many characters are encoded together.
GROUP_CHARACTERS = 4_000_000
#: So many chunks are segmented at once, and longer ones (up to 255 would do) on their own.
BLOCK_CHUNKS, LONG_CHUNK = 3_000, 100
#: Ids that a worker gathers before it hands rows on.
HELD_IDS = 500_000

_CHUNKS = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
FAR = 1 << 60
_NO_CHARACTER = 0x1FFFFF
Segmentation = tuple[int, tuple[int, ...]]
Choice = tuple[int, list[tuple[int, int, tuple[int, ...]]]]


def text_chunks(text: str) -> list[str]:
    """The parts of a text that no piece crosses; without runs of spaces, plain splitting finds them faster."""
    if SPACE * 2 in text or "\0" in text:
        return _CHUNKS.findall(text)
    return list(filter(None, text.replace("\n", "\0\n\0").replace(SPACE, "\0" + SPACE).split("\0")))


@dataclass
class Lattice:
    """Segments text by scored pieces; bytes has the ids of the 256 single-byte pieces."""

    pieces: dict[str, tuple[int, int]]  # id, score
    bytes: list[int]

    def __post_init__(self) -> None:
        self.table: dict[str, tuple[int, int] | None] = {p[:k]: None for p in self.pieces for k in range(1, len(p))}
        self.table.update(self.pieces)
        self.unknown = min(s for _, s in self.pieces.values()) - UNKNOWN
        self.crossing = any(re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", p, re.DOTALL) for p in self.pieces)
        number = {"": 0} | {p: k for k, p in enumerate(self.table, 1)}
        steps = sorted((number[p[:-1]] << 21 | ord(p[-1]), k) for p, k in number.items() if p)
        self._steps, self._next = np.array([*steps, (FAR, 0)], np.int64).T.copy()
        self._id, self._score = np.array([(-1, 0), *(p or (-1, 0) for p in self.table.values())], np.int64).T.copy()

    def edges(self, text: str) -> list[tuple[int, int, int, tuple[int, ...]]]:
        """(start, end, score, ids) of all pieces in the text, by start."""
        found, table, length = [], self.table, len(text)
        for i in range(length):
            j = i + 1
            while j <= length:
                piece = table.get(text[i:j], 0)
                if piece:
                    found.append((i, j, piece[1], piece[:1]))
                elif piece == 0:
                    break
                j += 1
            if text[i] not in self.pieces:
                found.append((i, i + 1, self.unknown, tuple(self.bytes[b] for b in text[i].encode("utf-8", "replace"))))
        return found

    @staticmethod
    def forward(edges: list[tuple[int, int, int, tuple[int, ...]]], length: int) -> list[int]:
        """The best score from the start to each place."""
        best = [0, *[-FAR] * length]
        for i, j, s, _ in edges:
            if best[i] + s > best[j]:
                best[j] = best[i] + s
        return best

    def nbest(self, text: str, n: int) -> list[Segmentation]:
        """The n best segmentations (score, ids), best first.

        A state of the search links to the one it came from, and no place is left more than n times, since
        more than n ways to the end can't all be among the best. So memory grows with the text's length alone.
        """
        edges = self.edges(text)
        forward, ends = self.forward(edges, len(text)), [[] for _ in range(len(text) + 1)]
        for i, j, s, ids in edges:
            ends[j].append((i, s, ids))
        left, order = [0] * (len(text) + 1), count()
        agenda: list[tuple[int, int, int, int, tuple | None]] = [(-forward[-1], 0, len(text), 0, None)]
        found: list[Segmentation] = []
        while agenda and len(found) < n:
            total, _, j, behind, path = heapq.heappop(agenda)
            if j == 0:
                whole = []
                while path:
                    whole += path[0]
                    path = path[1]
                found.append((-total, tuple(whole)))
            elif left[j] < n:
                left[j] += 1
                for i, s, ids in ends[j]:
                    if left[i] < n:
                        heapq.heappush(agenda, (-(forward[i] + s + behind), -next(order), i, behind + s, (ids, path)))
        return found

    def best(self, text: str) -> tuple[int, int, list[int]]:
        """Score of the best segmentation, what the second best lacks to it, and the best ids.

        The second best has a piece that the best has not, so it is the best path through such a piece.
        """
        edges, length = self.edges(text), len(text)
        forward, rest = self.forward(edges, length), [*[-FAR] * length, 0]
        for i, j, s, _ in reversed(edges):
            if rest[j] + s > rest[i]:
                rest[i] = rest[j] + s
        total, at, ids, second = forward[-1], length, [], -FAR
        for i, j, s, own in reversed(edges):
            if j == at and forward[i] + s == forward[j]:
                ids.append(own)
                at = i
            elif forward[i] + s + rest[j] > second:
                second = forward[i] + s + rest[j]
        return total, total - second, [x for own in reversed(ids) for x in own]

    def best_of_many(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What ``best`` finds for each chunk (none empty), all at once: scores, lacks, numbers of ids and all ids in a row.

        The chunks' lattices lie side by side in one array of places, and each step extends the paths
        of all chunks from their k-th character.
        """
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        code = np.frombuffer("\n".join([*chunks, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        last = np.cumsum(sizes + 1) - 1
        code[last] = _NO_CHARACTER
        chunk = np.repeat(np.arange(len(chunks)), sizes + 1)
        offset = np.arange(len(code)) - (last - sizes)[chunk]

        start, length, piece = self._found(code)
        order = np.argsort(offset[start].astype(np.uint8), kind="stable")
        start, end, piece = start[order], (start + length)[order], piece[order]
        score = np.where(piece < 0, self.unknown, self._score[piece])
        bounds = np.searchsorted(offset[start], np.arange(sizes.max() + 1))
        steps = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:])]

        forward, back, rest = np.full(len(code), -FAR), np.zeros(len(code), np.int64), np.full(len(code), -FAR)
        forward[last - sizes], rest[last] = 0, 0
        for step in steps:  # ends differ within a step
            total, to = forward[start[step]] + score[step], end[step]
            better = np.flatnonzero(total >= forward[to])
            forward[to[better]], back[to[better]] = total[better], better + step.start
        for step in reversed(steps):
            np.maximum.at(rest, start[step], rest[end[step]] + score[step])

        taken, at = np.zeros(len(start), bool), last
        while at.size:
            taken[back[at]] = True
            at = start[back[at]]
            at = at[offset[at] > 0]
        second = np.full(len(chunks), -FAR)
        other = np.flatnonzero(~taken)
        np.maximum.at(second, chunk[start[other]], (forward[start] + score + rest[end])[other])

        path = np.flatnonzero(taken)
        path = path[np.argsort(start[path])]
        single, number = piece[path] < 0, np.ones(len(path), np.int64)
        spelled = [chr(c).encode("utf-8", "replace") for c in code[start[path[single]]].tolist()]
        number[single] = [len(b) for b in spelled]
        ids = np.repeat(self._id[piece[path]], number)
        ids[np.repeat(single, number)] = np.array(self.bytes)[np.frombuffer(b"".join(spelled), np.uint8)]
        counts = np.bincount(chunk[start[path]], number, len(chunks)).astype(np.int64)
        return forward[last], forward[last] - second, counts, ids

    def _found(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, prefix number or -1 for an unknown character) of all pieces in the characters."""
        at = np.flatnonzero(code != _NO_CHARACTER)
        prefix, length, found = np.zeros(len(at), np.int64), 0, []
        uncovered = code != _NO_CHARACTER
        while at.size:
            step = prefix << 21 | code[at + length]
            place = np.searchsorted(self._steps, step)
            known = self._steps[place] == step
            at, prefix, length = at[known], self._next[place[known]], length + 1
            whole = self._id[prefix] >= 0
            found.append((at[whole], np.full(whole.sum(), length), prefix[whole]))
            if length == 1:
                uncovered[at[whole]] = False
        single = np.flatnonzero(uncovered)
        found.append((single, np.ones(len(single), np.int64), np.full(len(single), -1)))
        return tuple(map(np.concatenate, zip(*found)))

    def encode(self, texts: Iterable[str], n: int) -> Iterator[tuple[np.ndarray, list[Choice]]]:
        """Best ids of each whole text, and the n best as (score, changes to the best ids).

        A change (at, drop, ids) puts ids in place of so many of the best ones. One of the n best
        never changes other chunks than the n - 1 whose second choice costs least. Texts are taken
        in groups, and each distinct chunk of a group is segmented once.
        """
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size > GROUP_CHARACTERS:
                yield from self._encode_group(group, n)
                group, size = [], 0
        yield from self._encode_group(group, n)

    def _encode_group(self, texts: list[str], n: int) -> Iterator[tuple[np.ndarray, list[Choice]]]:
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        rows = []
        for text in texts:
            text = SPACE + text.replace(" ", SPACE) if text else ""
            chunks = [text] * bool(text) if self.crossing else text_chunks(text)
            rows.append(np.fromiter(map(numbers.__getitem__, chunks), np.int32, len(chunks)))
        chunks = list(numbers)
        score, lack, length, start = np.zeros((4, len(chunks)), np.int64)
        held, parts = 0, []
        long = [k for k, c in enumerate(chunks) if len(c) > LONG_CHUNK]
        short = np.setdiff1d(np.arange(len(chunks)), long)
        for part in (short[a : a + BLOCK_CHUNKS] for a in range(0, len(short), BLOCK_CHUNKS)):
            score[part], lack[part], length[part], ids = self.best_of_many([chunks[k] for k in part])
            start[part] = held + np.cumsum(length[part]) - length[part]
            parts.append(ids)
            held += len(ids)
        for k in long:
            score[k], lack[k], ids = self.best(chunks[k])
            start[k], length[k] = held, len(ids)
            parts.append(np.array(ids))
            held += len(ids)
        known = np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int32)

        @cache
        def others(k: int) -> list[tuple[int, tuple[int, ...]]]:
            """What the next best segmentations of a chunk lack to the best, and their ids."""
            best = tuple(known[start[k] : start[k] + length[k]].tolist())
            return [(s - int(score[k]), ids) for s, ids in self.nbest(chunks[k], n) if ids != best][: n - 1]

        for row in rows:
            sizes = length[row]
            before = np.cumsum(sizes) - sizes
            ids = known[runs(start[row], sizes)]
            total, choices = int(score[row].sum()), []
            for i in np.argsort(lack[row], kind="stable")[: n - 1].tolist():
                place = int(before[i]), int(sizes[i])
                choices.append([(0, None), *((lost, (*place, ids)) for lost, ids in others(int(row[i])))])
            combined = sorted(((sum(c[0] for c in combo), k, combo) for k, combo in enumerate(product(*choices))), key=lambda c: (-c[0], c[1]))
            yield ids, [(total + lost, [c[1] for c in combo if c[1]]) for lost, _, combo in combined[:n]]


def read_lattice(model_file: str) -> Lattice:
    """Pieces of a SentencePiece model file.

    Models of the BPE kind rank pieces instead of giving probabilities. These get the probability
    that Zipf's law gives their rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    numbers = range(model.get_piece_size())
    usual = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in usual}
    if all(s == int(s) for s in scores.values()):
        norm = math.log(math.log(len(usual)) + 0.5772)
        order = sorted(usual, key=lambda i: (-scores[i], i))
        scores = {i: -math.log(rank) - norm for rank, i in enumerate(order, 1)}
    pieces = {model.id_to_piece(i): (i, round(scores[i] * UNIT)) for i in usual}
    return Lattice(pieces, [i for i in numbers if model.is_byte(i)] or [model.unk_id()] * 256)


@lru_cache(maxsize=2)
def worker_lattice(pieces: tuple[tuple[str, tuple[int, int]], ...], single: tuple[int, ...]) -> Lattice:
    """One lattice a worker process, since it takes a while to build."""
    return Lattice(dict(pieces), list(single))


def piece_bytes(lattice: Lattice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each id stands for in a decoded text: all bytes in a row, and each id's start and length there."""
    spelled = {i: p.replace(SPACE, " ").encode() for p, (i, _) in lattice.pieces.items()}
    spelled |= {i: bytes([b]) for b, i in enumerate(lattice.bytes)}
    rows = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    length = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.frombuffer(b"".join(rows), np.uint8), np.cumsum(length) - length, length


def runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places of many runs, one after the other."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


def decode(ids: np.ndarray, spelled: tuple[np.ndarray, np.ndarray, np.ndarray]) -> str:
    """The text of ids, without the space that the encoder put in front."""
    data, start, length = spelled
    return data[runs(start[ids], length[ids])].tobytes().decode("utf-8", "replace")[1:]


def nbest_segmentations(docs: DataFrame, model_file: str, n: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ids (of the best segmentation), ``nbest`` and ``decoded_crc32``.

    ``nbest`` lists score (natural logarithm) and changes of each of the n best segmentations, best
    first. A change (at, drop, ids) replaces ``drop`` of the best ids from ``at`` on. Texts are whole;
    null counts as empty and has no ids. ``decoded_crc32`` is the checksum of the text read back from ids.
    """
    lattice = read_lattice(model_file)
    pieces, single = tuple(lattice.pieces.items()), tuple(lattice.bytes)

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        worker = worker_lattice(pieces, single)
        spelled, columns = piece_bytes(worker), [key, "ids", "nbest", "decoded_crc32"]
        for batch in batches:
            rows, held = [], 0
            for name, (ids, best) in zip(batch["_key"], worker.encode(batch["_text"], n)):
                changes = [
                    {"score": s / UNIT, "changes": [{"at": a, "drop": d, "ids": list(x)} for a, d, x in c]} for s, c in best
                ]
                rows.append((name, ids, changes, zlib.crc32(decode(ids, spelled).encode("utf-8", "replace"))))
                held += len(ids)
                if held > HELD_IDS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    kind = docs.schema[key].dataType.simpleString()
    changes = "array<struct<score:double,changes:array<struct<at:int,drop:int,ids:array<int>>>>>"
    rows = with_workers(docs).select(F.col(key).alias("_key"), whole_text(text).alias("_text"))
    return rows.mapInPandas(segment, f"`{key}` {kind}, ids array<int>, nbest {changes}, decoded_crc32 long")
