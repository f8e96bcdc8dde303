"""A small causal self-attention language model over subword ids, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.columns import add_text_columns
from eventflow.llm.exchange import find
from eventflow.llm.subwords import encoder
from eventflow.llm.words import Words, split_words, text_blocks

#: Window of the model, tokens scored in each window after a text's first, width of its states.
WINDOW, STRIDE, WIDTH, HIDDEN = 48, 32, 16, 32
#: Subwords with counts of their own for what follows them, classes of one subword, classes of several.
INPUTS, SINGLE, SHARED = 1024, 192, 64
#: A subword's vector is the sum of a row of each of two tables with SLOTS and SLOTS - 1 rows; no two subwords share both.
SLOTS = 2048
#: Windows worked on at once, few enough for their arrays to stay in a core's cache.
TOGETHER = 16
#: Places whose classes are scored at once, for the same reason.
PLACES = 128
#: Cells of the largest table of places and members of their class.
TABLE = 1 << 17
#: Which places of a window each of its places sees.
EARLIER = np.tri(WINDOW, dtype=np.float32)


class Subwords(NamedTuple):
    """How the model numbers ids: 1 for the most frequent and so on, 0 for the start of a text.

    The first SINGLE numbers are a class each; the others are cut into SHARED classes, see ``class_bounds``.
    log_share has the log share of each number in its class. The last id is the end of a text.
    """

    numbers: np.ndarray
    log_share: np.ndarray


class Tokens(NamedTuple):
    ids: np.ndarray
    counts: np.ndarray  # per text, with its end


def flat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


class Spelled(NamedTuple):
    """Words by ascending hash, and where the ids of each stand in ``ids``."""

    hashes: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray


#: Which ids begin with a space, and the words met so far, kept for the next texts of a task.
LATEST: dict = {}
#: Ids kept for words met so far; beyond these, words are encoded anew.
KEPT = 1 << 20


def use_vocabulary(vocabulary: bytes) -> None:
    if LATEST.get("vocabulary") != vocabulary:
        tokens = encoder(vocabulary)
        opens = np.array([tokens.decode_single_token_bytes(i)[:1] == b" " for i in range(tokens.n_vocab)])
        LATEST.update(vocabulary=vocabulary, opens=opens, spelled=Spelled(np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)))


def spell(words: Words, hashes: np.ndarray, first: np.ndarray, vocabulary: bytes) -> Spelled:
    """Ids of at least the words with these ascending hashes, each of which stands at ``first``; those met before are not encoded again."""
    use_vocabulary(vocabulary)
    known = LATEST["spelled"]
    if len(known.ids) > KEPT:
        known = Spelled(*(part[:0] for part in known))
    new = ~find(known.hashes, hashes)[1]
    if new.any():
        data = np.where((words.data >= 65) & (words.data <= 90), words.data + 32, words.data).astype(np.uint8)
        raw, at = data.tobytes(), first[new]
        spaced, encode = [b" " + raw[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())], encoder(vocabulary).encode_ordinary
        ids = np.array(encode(b"".join(spaced).decode()), np.int64)
        begins = np.flatnonzero(LATEST["opens"][ids])
        if len(begins) < len(spaced):  # words of blanks such as U+3000 ran into the next word's space
            apart = [encode(word.decode()) for word in spaced]
            ids, begins = np.concatenate(apart), np.cumsum([0, *map(len, apart[:-1])])
        added = hashes[new], begins + len(known.ids), np.diff(np.r_[begins, len(ids)]), ids
        *by_word, ids = (np.concatenate(parts) for parts in zip(known, added))
        order = np.argsort(by_word[0])
        known = Spelled(*(part[order] for part in by_word), ids)
    LATEST["spelled"] = known
    return known


def encode_texts(texts: pa.Array, vocabulary: bytes) -> Tokens:
    """Ids of folded texts with single spaces; each distinct word is encoded once. An end follows each text."""
    words = split_words(texts, lower=True)
    hashes, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    spelled = spell(words, hashes, first, vocabulary)
    own = np.searchsorted(spelled.hashes, hashes)[place]
    lengths = spelled.sizes[own]
    per_text = np.bincount(words.text, weights=lengths, minlength=len(texts)).astype(np.int64) + 1
    out = np.full(per_text.sum(), encoder(vocabulary).eot_token)
    inside = np.ones(len(out), bool)
    inside[np.cumsum(per_text) - 1] = False
    out[inside] = spelled.ids[flat_ranges(spelled.begins[own], lengths)]
    return Tokens(out, per_text)


@lru_cache(maxsize=4)
def class_bounds(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the shared classes of the numbers below ``size`` begin and the last one ends, and the class of each number.

    Classes grow with the square of their place. A number is weighed against all others of its class each
    time it occurs, so frequent ones have few others in theirs and rare ones many.
    """
    shared, place = max(0, size - 1 - SINGLE), np.arange(SHARED + 1)
    bounds = 1 + SINGLE + np.minimum(shared, np.maximum(place, shared * place**3 // SHARED**3))
    return bounds, np.r_[0, np.arange(SINGLE), SINGLE + np.repeat(place[:-1], np.diff(bounds))]


def members(numbers: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """For each shared class of several: where its numbers stand, the range of its members, and which of them each is.

    A class that would need a large table of places and members comes in parts.
    """
    bounds, classes = class_bounds(size)
    places = np.flatnonzero(numbers >= bounds[np.argmax(np.diff(bounds) > 1)])
    own = classes[numbers[places]] - SINGLE
    places = places[np.argsort(own.astype(np.int16), kind="stable")]
    ends = np.cumsum(np.bincount(own, minlength=SHARED))
    for k in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
        low, high = bounds[k : k + 2].tolist()
        most = max(1, TABLE // (high - low))
        for first in range(ends[k - 1] if k else 0, ends[k], most):
            at = places[first : min(first + most, ends[k])]
            yield at, slice(low, high), numbers[at] - low


def count_subwords(documents: DataFrame, vocabulary: bytes) -> tuple[Subwords, np.ndarray]:
    """Count every id of every text, and which class follows which number, as log probabilities.

    A first count numbers the ids. Both results have a bounded size: an entry for each id, and one for
    each class after each of the first numbers; the rare ones after those have one entry together.
    """
    size, classes = len(vocabulary.splitlines()) + 1, SINGLE + SHARED

    def counted(keys_of, most: int) -> np.ndarray:
        def count(batches):
            for block in text_blocks(batches):
                n = np.bincount(keys_of(encode_texts(block["text"], vocabulary)), minlength=most)
                keys = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n[keys])], ["key", "n"])

        rows = documents.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(most)
        counts[rows["key"]] = rows["n"]
        return counts

    ids = counted(lambda tokens: tokens.ids, size)
    order, numbers = np.argsort(-ids, kind="stable"), np.empty(size, np.int64)
    numbers[order] = np.arange(1, size + 1)

    _, class_of = class_bounds(size + 1)

    def follow(tokens: Tokens) -> np.ndarray:
        own = numbers[tokens.ids]
        return np.minimum(previous(own, tokens.counts), INPUTS - 1) * classes + class_of[own]

    pairs = counted(follow, INPUTS * classes).reshape(INPUTS, classes)
    overall = (pairs.sum(axis=0) + 1) / (pairs.sum() + classes)
    follows = np.log((pairs + 20 * overall) / (pairs.sum(axis=1, keepdims=True) + 20)).astype(np.float32)
    known, own_class = ids[order] + 0.1, class_of[1 : size + 1]
    log_share = np.log(known / np.bincount(own_class, weights=known)[own_class])
    return Subwords(numbers, np.r_[0, log_share].astype(np.float32)), follows


def previous(numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The number before each one, 0 at the start of a text."""
    before = np.r_[0, numbers[:-1]] if len(numbers) else numbers
    before[np.cumsum(counts) - counts] = 0
    return before


def first_weights(seed: int = 0) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    shapes = {
        "slots": (2 * SLOTS - 1, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
        "own": (WIDTH, HIDDEN), "seen": (WIDTH, HIDDEN), "bias": (HIDDEN,), "out": (HIDDEN, SINGLE + SHARED), "member": (HIDDEN, WIDTH),
    }
    scale = {"slots": 0.2, "place": 0.3, "bias": 0, "out": 0, "member": 0}
    return {k: (random.normal(size=s) * scale.get(k, s[0] ** -0.5)).astype(np.float32) for k, s in shapes.items()}


def vectors_of(slots: np.ndarray, size: int) -> np.ndarray:
    """The vector of each number below ``size``."""
    def repeated(rows: np.ndarray) -> np.ndarray:
        return np.tile(rows, (-(-size // len(rows)), 1))[:size]

    vectors = repeated(slots[:SLOTS])
    vectors += repeated(slots[SLOTS:])
    return vectors


def slot_slopes(slopes: np.ndarray) -> np.ndarray:
    """Slopes of the slots from those of all numbers' vectors."""
    def folded(rows: int) -> np.ndarray:
        times, rest = divmod(len(slopes), rows)
        total = slopes[: times * rows].reshape(times, rows, WIDTH).sum(axis=0)
        total[:rest] += slopes[times * rows :]
        return total

    return np.concatenate([folded(SLOTS), folded(SLOTS - 1)])


def window_groups(used: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Windows to work on together, and the first place that they use: those after a text's first use only their end."""
    for low, own in (0, used[:, 0]), (WINDOW - STRIDE, ~used[:, 0]):
        rows = np.flatnonzero(own)
        for first in range(0, len(rows), TOGETHER):
            yield rows[first : first + TOGETHER], low


def states(w: dict[str, np.ndarray], vectors: np.ndarray, inputs: np.ndarray, low: int) -> tuple[np.ndarray, ...]:
    """What the model knows at each place from ``low`` on in each window; a place sees only itself and earlier ones."""
    x = vectors[inputs]
    x += w["place"]
    late = x[:, low:].reshape(-1, WIDTH)
    k, v = (times(x, w[name]) for name in ("key", "value"))
    q = (late @ (w["query"] * np.float32(WIDTH**-0.5))).reshape(len(x), -1, WIDTH)
    a = q @ k.transpose(0, 2, 1)
    powers(a)
    a *= EARLIER[low:]
    factor = 1 / (row_sums(a) + np.float32(1e-30))
    c = a @ v
    c *= factor
    h = late @ w["own"]
    h += c.reshape(-1, WIDTH) @ w["seen"]
    h += w["bias"]
    return x, q, k, v, a, factor, c, np.tanh(h, out=h).reshape(len(x), -1, HIDDEN)


def times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each place's row times the weights, as one product."""
    return (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], -1)


def row_sums(x: np.ndarray) -> np.ndarray:
    return times(x, np.ones((x.shape[-1], 1), np.float32))


def powers(z: np.ndarray) -> np.ndarray:
    """The exponential of each value, 60 at most, in place."""
    if z.max(initial=0) > 60:
        np.minimum(z, 60, out=z)
    return np.exp(z, out=z)


def misses(z: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Turn each row of scores into its probabilities less 1 at the right place, but for a factor, which is returned."""
    total = row_sums(powers(z))
    z[np.arange(len(z)), right] -= total[:, 0]
    return 1 / total


def class_scores(w: dict[str, np.ndarray], h: np.ndarray, before: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores of the classes that may follow each place, for some places at a time."""
    before = np.minimum(before, INPUTS - 1)
    for first in range(0, len(h), PLACES):
        part = slice(first, first + PLACES)
        z = h[part] @ w["out"]
        z += w["pairs"][before[part]]
        yield part, z


def log_chances(w: dict[str, np.ndarray], vectors: np.ndarray, log_share: np.ndarray, inputs: np.ndarray, targets: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Log probability of the number that follows each used place: that of its class, and its own within the class."""
    everywhere = np.empty((*used.shape, HIDDEN), np.float32)
    for rows, low in window_groups(used):
        everywhere[rows, low:] = states(w, vectors, inputs[rows], low)[-1]
    h, after = everywhere[used], targets[used]
    found, own_class = np.empty(len(h), np.float32), class_bounds(len(log_share))[1][after]
    for part, z in class_scores(w, h, inputs[used]):
        found[part] = z[np.arange(len(z)), own_class[part]]
        found[part] -= np.log(row_sums(powers(z))[:, 0])
    wanted = h @ w["member"]
    for at, own, which in members(after, len(log_share)):
        z = wanted[at] @ vectors[own].T
        z += log_share[own]
        found[at] += z[np.arange(len(at)), which]
        found[at] -= np.log(row_sums(powers(z))[:, 0])
    return found


def gradients(w: dict[str, np.ndarray], log_share: np.ndarray, inputs: np.ndarray, targets: np.ndarray, used: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean negative log likelihood of the used targets."""
    vectors = vectors_of(w["slots"], len(log_share))
    groups = [(rows, low, used[rows, low:], states(w, vectors, inputs[rows], low)) for rows, low in window_groups(used)]
    h = np.concatenate([found[-1][own] for _, _, own, found in groups])
    before, after = (np.concatenate([numbers[rows, low:][own] for rows, low, own, _ in groups]) for numbers in (inputs, targets))
    slopes = {name: np.zeros_like(w[name]) for name in ("place", "query", "key", "value", "own", "seen", "out")}
    wanted, dwanted = h @ w["member"], np.zeros((len(h), WIDTH), np.float32)
    dvectors = np.zeros_like(vectors)
    for at, own, which in members(after, len(log_share)):
        asked = wanted[at]
        dm = asked @ vectors[own].T
        dm += log_share[own]
        factor = misses(dm, which)
        dwanted[at] = dm @ vectors[own] * factor
        dvectors[own] += dm.T @ (asked * factor)
    slopes["member"] = h.T @ dwanted
    back = np.ascontiguousarray(w["out"].T)
    dstates, own_class = dwanted @ w["member"].T, class_bounds(len(log_share))[1][after]
    for part, dz in class_scores(w, h, before):
        factor = misses(dz, own_class[part])
        dstates[part] += dz @ back * factor
        slopes["out"] += (h[part] * factor).T @ dz
    dstates *= 1 - h * h
    slopes["bias"] = dstates.sum(axis=0)
    flat, scale, done, dinputs = lambda m: m.reshape(-1, m.shape[-1]), np.float32(WIDTH**-0.5), 0, []
    for rows, low, own, (x, q, k, v, a, factor, c, everywhere) in groups:
        dh = np.zeros_like(everywhere)
        dh[own] = dstates[done : done + own.sum()]
        done += own.sum()
        dc = times(dh, w["seen"].T) * factor
        ds = dc @ v.transpose(0, 2, 1)
        ds -= row_sums(dc * c)
        ds *= a
        dq, dk, dv = ds @ k * scale, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dc
        dx = times(dk, w["key"].T)
        dx += times(dv, w["value"].T)
        dx[:, low:] += times(dh, w["own"].T) + times(dq, w["query"].T)
        dinputs.append(flat(dx))
        late = flat(x[:, low:])
        slopes["place"] += dx.sum(axis=0)
        for name, seen, slope in ("query", late, dq), ("key", flat(x), dk), ("value", flat(x), dv), ("own", late, dh), ("seen", flat(c), dh):
            slopes[name] += seen.T @ flat(slope)
    numbers = np.concatenate([inputs[rows].ravel() for rows, *_ in groups]).astype(np.min_scalar_type(len(vectors)))
    order = np.argsort(numbers, kind="stable")
    first = np.flatnonzero(np.diff(numbers[order], prepend=numbers[order[0]] + 1))
    dvectors[numbers[order[first]]] += np.add.reduceat(np.concatenate(dinputs)[order], first)
    slopes["slots"] = slot_slopes(dvectors)
    return {name: slope / np.float32(len(h)) for name, slope in slopes.items()}


def windows(tokens: Tokens, subwords: Subwords) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows that score each token once: numbers before, token places, which are scored, and ids' texts."""
    more = np.maximum(0, -(-(tokens.counts - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(tokens.counts)), more + 1)
    number = flat_ranges(np.zeros(len(more), np.int64), more + 1)
    begin = np.cumsum(tokens.counts) - tokens.counts
    place = number[:, None] * STRIDE + np.arange(WINDOW)
    there = place < tokens.counts[text][:, None]
    scored = there & ((number[:, None] == 0) | (np.arange(WINDOW) >= WINDOW - STRIDE))
    at = np.where(there, begin[text][:, None] + place, 0)
    return previous(subwords.numbers[tokens.ids], tokens.counts)[at], at, scored, text


def train(w: dict[str, np.ndarray], tokens: Tokens, subwords: Subwords, rate: float, seed: int, batch: int = 256) -> dict[str, np.ndarray]:
    """One pass of Adam over all windows, in smaller batches where there are few."""
    inputs, at, used, _ = windows(tokens, subwords)
    targets = subwords.numbers[tokens.ids[at]]
    w = {k: v if k == "pairs" else v.copy() for k, v in w.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items() if k != "pairs"} for _ in range(2))
    order = np.random.default_rng(seed).permutation(len(inputs))
    batch = min(batch, max(16, len(order) // 64))
    for step, part in enumerate(np.array_split(order, max(1, len(order) // batch)), 1):
        for name, slope in gradients(w, subwords.log_share, inputs[part], targets[part], used[part]).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope * slope - square[name])
            w[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
    return w


def fit_language_model(documents: DataFrame, vocabulary: bytes, share: float = 1.0, rounds: int = 3) -> tuple[Subwords, dict[str, np.ndarray]]:
    """Learn from texts: all give the counts the model starts from, and all train the attention unless ``share`` asks for fewer.

    Each row belongs to one round, chosen by all its columns, so copies of a text spread over the rounds.
    In each round every task trains a copy of the weights on its texts of that round; the next round starts
    from their average, weighted by tokens. Null and empty texts teach only that a text can end at once.
    """
    subwords, pairs = count_subwords(documents, vocabulary)
    weights = first_weights() | {"pairs": pairs}
    shapes = {k: v.shape for k, v in weights.items() if k != "pairs"}
    sizes = np.cumsum([np.prod(shape) for shape in shapes.values()])[:-1]
    steps = 1 << 20
    row = F.pmod(F.xxhash64(*[documents[c] for c, kind in documents.dtypes if "map<" not in kind]), F.lit(steps))
    for number in range(rounds):
        start, rate = weights, (0.01, 0.005, 0.002)[min(number, 2)]
        low, high = (round(share * steps * k / rounds) for k in (number, number + 1))
        own = documents.where(row.between(low, high - 1)).select("text")

        def learn(batches):
            local, seen = start, 0
            for block in text_blocks(batches):
                tokens = encode_texts(block["text"], vocabulary)
                local = train(local, tokens, subwords, rate, seed=seen)
                seen += len(tokens.ids)
            if seen:
                flat = np.concatenate([local[k].ravel() for k in shapes]).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), seen))], ["i", "x", "n"])

        rows = own.mapInArrow(learn, "i long, x double, n long").groupBy("i").agg((F.sum("x") / F.sum("n")).alias("x")).toPandas()
        if len(rows):
            flat = rows.sort_values("i")["x"].to_numpy(np.float32)
            weights = {k: part.reshape(shapes[k]) for k, part in zip(shapes, np.split(flat, sizes))} | {"pairs": pairs}
    return subwords, weights


def score_texts(documents: DataFrame, vocabulary: bytes, model: tuple[Subwords, dict[str, np.ndarray]], batch: int = 2048) -> DataFrame:
    """Add lm_score, the log10 probability of each text and its end, and lm_tokens.

    Long texts are scored in overlapping windows; every token counts once, with at least
    WINDOW - STRIDE tokens before it where the text has them. Null and empty texts are just an end.
    """
    subwords, weights = model

    def score(texts: pa.Array) -> list[pa.Array]:
        tokens = encode_texts(texts, vocabulary)
        inputs, at, used, text = windows(tokens, subwords)
        numbers, vectors = subwords.numbers[tokens.ids], vectors_of(weights["slots"], len(subwords.log_share))
        total = np.zeros(len(texts))
        for low in range(0, len(inputs), batch):
            part = slice(low, low + batch)
            found = log_chances(weights, vectors, subwords.log_share, inputs[part], numbers[at[part]], used[part])
            total += np.bincount(np.repeat(text[part], used[part].sum(axis=1)), weights=found, minlength=len(texts))
        return [pa.array(total / np.log(10)), pa.array(tokens.counts)]

    return add_text_columns(documents, "lm_score double, lm_tokens long", score)
