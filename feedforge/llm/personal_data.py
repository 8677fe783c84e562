"""Personal data in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find e-mail and network addresses, card numbers and international phone numbers. The
field labels the words around other digits and at-signs by their shapes and so adds what the
patterns cannot express, such as national phone numbers and disguised e-mail addresses.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedforge.llm.tables import with_text_columns

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]  # kind, start, stop

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> list[Span]:
    """Addresses, found from their at-signs so that long runs of letters are read once."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            out.append((0, start, host.end()))
            last = host.end()
        at = text.find("@", max(at + 1, last))
    return out


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and stop of everything the patterns find, by kind, then start."""
    out = _emails(text)
    if not _DIGIT.search(text):
        return out
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            out.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            out.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                out.append((3, *m.span()))
    return out


# Made-up lines to train on. {kind:...} marks personal data; other numbers are not personal.
LABELLED = """
call {phone:(212) 555-0147} after nine
phone {phone:(415) 555-0199} or write
my number is {phone:646-555-0123} thanks
reach us at {phone:303-555-0178} today
tel {phone:202.555.0136} for orders
office {phone:(713) 555-0104} is open
ring {phone:020 7946 0958} in london
text {phone:555-0142} now
fax {phone:312-555-0188} and mail
dial {phone:(503) 555-0110} please
mobile {phone:07700 900123} works
the line {phone:617.555.0155} was busy
write to {email:jane.doe (at) mail.example} soon
mail {email:sales [at] shop.example} for prices
contact {email:info(at)firm.example} today
ask {email:bob [at] home.example} about it
send it to {email:kim (at) work.example} please
we met at 10:30 on 2024-05-17 in room 12
the price fell by 3.5 percent to 1,250 euros
order 4417 shipped on 03/11/2023 by post
version 2.14.3 fixes 27 bugs and 4 leaks
pages 112-118 of volume 9 are missing
born in 1984 and moved in 2001 again
the code 9f3a77c0d1 and token a8812bc4 expired
isbn 978-3-16-148410-0 is out of print
about 40000 people in 12 towns came
item 88231907 costs 19.99 plus tax
reference 5500123498761234 was declined
section 4.2.1 and table 7 show it
scores were 21-14 and 7-3 at the end
in 1999-2004 it grew by 12 to 15
the 3rd of 25 teams won 100 points
row 17 column 4 holds 0.00125
key 24be64439e3e49cf46b2 in line 62
token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" in the file
the secret = "a61c0d33fe9048b7aa25d1190c6e7f2b8d4403ce" was found
stored under 7216650943318207 the other day
half past 7 on channel 4 at 90 volts
call me on {phone:07700 900118}.
phone me on {phone:07911 123987} tonight
text or call me at {phone:555-0173}
text {phone:555-0161} to join
at 10:15 call {phone:555-0116}.
from 9:30 phone {phone:555-0127} instead
you can call {phone:07911 123456}, day or night
my phone: {phone:555 201 4477}
phone number: {phone:212 555 0163}.
our number is {phone:555 318 2290} again
call {phone:1-800-555-0111}
call toll free {phone:1-888-555-0170}.
fax: {phone:1-212-555-0125}
ring me on {phone:0161 496 0752}
tel: {phone:020 7946 0101}, office hours only
dial {phone:555-0186}.
on 2023-11-02 09:15 the run began
logged at 2024-01-30 17:45 by the server
from 2021-06-01 to 2021-06-30 we were away
it lies at 51.5074 12.1278 on the map
position 48.8566 23.3522 was reached
coordinates: 35.6895 39.6917
the model 737-8200 is new
a model 747-4000 and part 555-1200
part number 440-1207 fits the type 320-2000
the boeing 777-3000 flew over
isbn 978-0-13-110362-7
isbn 978-1-86197-271-2 is a book
from 2015-2018 they sold 3400 units
""".strip().splitlines()

_WORD = re.compile(r"\S+")
_CLOSING = ".,;:!?"  # marks that end a word without being part of it
_TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]", re.I)
_STATES = 1 + 2 * len(KINDS)  # other, then first and further words of each kind
_FEATURES = 1 << 12
_CUES = 4  # words before one that may tell what it is
_REACH = 4  # words of context on either side
_PIECE = 168  # words decided at once
_OVERLAP = 16  # words seen on either side of these, as many as the longest span has


def _shape(word: str) -> str:
    """The word with digits as 9 and letters as a, runs of letters once."""
    return re.sub("a+", "a", re.sub(r"[^\W\d_]", "a", re.sub("[0-9]", "9", word[:40])))


def _features(words: list[str]) -> np.ndarray:
    """Hashed features of each word: its shape and those around it, its length and marks, and the words before it."""
    words = [word.rstrip(_CLOSING) or word for word in words]
    shapes = ["<", *map(_shape, words), ">"]
    plain = ["<"] * _CUES + [word[:40].lower() if shape == "a" else "9" for word, shape in zip(words, shapes[1:])]
    rows = []
    for i, word in enumerate(words, 1):
        marks = "".join(sorted(set(re.sub(r"[\w]", "", word[:40]))))
        names = [f"s{shapes[i]}", f"p{shapes[i - 1]}", f"n{shapes[i + 1]}", f"b{shapes[i]}|{shapes[i + 1]}",
                 f"l{min(len(word), 20)}", f"m{marks}", f"d{min(sum(map(str.isdigit, word[:40])), 12)}",
                 *(f"w{before}" for before in plain[i - 1 : i - 1 + _CUES])]
        rows.append([crc32(n.encode()) % _FEATURES for n in names])
    return np.array(rows, np.int64)


@dataclass
class ChainField:
    """Weights of word features per state, and of steps between states."""

    words: np.ndarray
    steps: np.ndarray

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The best states of each sequence of word features: Viterbi over all of them at once."""
        lengths = np.array([len(s) for s in sequences])
        longest = lengths.max()
        scores = np.zeros((len(sequences), longest, _STATES))
        for row, s in zip(scores, sequences):
            row[: len(s)] = self.words[s].sum(1)
        best, back = scores[:, 0], np.zeros((len(sequences), longest, _STATES), np.int8)
        for t in range(1, longest):
            paths = best[:, :, None] + self.steps
            back[:, t] = np.where((t < lengths)[:, None], paths.argmax(1), np.arange(_STATES))
            best = np.where((t < lengths)[:, None], paths.max(1) + scores[:, t], best)
        states = np.zeros((len(sequences), longest), np.int64)
        states[:, -1] = best.argmax(1)
        for t in range(longest - 1, 0, -1):
            states[:, t - 1] = back[np.arange(len(sequences)), t, states[:, t]]
        return [s[:n] for s, n in zip(states, lengths)]


def _labelled(line: str) -> tuple[list[str], list[int]]:
    words, states = [], []
    for kind, marked, plain in re.findall(r"\{(\w+):([^}]*)\}|([^{}\s]+)", line):
        for i, word in enumerate((marked or plain).split()):
            words.append(word)
            states.append(1 + 2 * KINDS.index(kind) + (i > 0) if kind else 0)
    return words, states


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


@cache
def fit_chain(rounds: int = 100, rate: float = 0.1, decay: float = 0.0005) -> ChainField:
    """Fit the field to ``LABELLED`` by gradient ascent on its likelihood (forward-backward sums)."""
    field = ChainField(np.zeros((_FEATURES, _STATES)), np.zeros((_STATES, _STATES)))
    for inside in range(len(KINDS)):  # a further word follows only a first or further one
        allowed = [1 + 2 * inside, 2 + 2 * inside]
        field.steps[[s for s in range(_STATES) if s not in allowed], 2 + 2 * inside] = -1e3
    rows = [(_features(words), np.array(states)) for words, states in map(_labelled, LABELLED)]
    for _ in range(rounds):
        for features, states in rows:
            scores = field.words[features].sum(1)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for t in range(1, len(scores)):
                ahead[t] += _log_sum(ahead[t - 1][:, None] + field.steps, 0)
            for t in range(len(scores) - 2, -1, -1):
                behind[t] = _log_sum(field.steps + scores[t + 1] + behind[t + 1], 1)
            total = _log_sum(ahead[-1], 0)
            wanted = np.eye(_STATES)[states] - np.exp(ahead + behind - total)
            for t in range(1, len(scores)):
                both = np.exp(ahead[t - 1][:, None] + field.steps + scores[t] + behind[t] - total)
                field.steps -= rate * both
                field.steps[states[t - 1], states[t]] += rate
            field.words *= 1 - decay
            np.add.at(field.words, features, rate * wanted[:, None, :])
    return field


def field_spans(texts: list[str], known: list[list[Span]], field: ChainField) -> list[list[Span]]:
    """What the field adds to the spans already ``known`` in each text, never overlapping them."""
    out: list[list[Span]] = [[] for _ in texts]
    pieces, places = [], []
    for number, (text, spans) in enumerate(zip(texts, known)):
        taken = sorted((start, stop) for _, start, stop in spans)
        triggers, free, next_taken = [], [], 0
        for m in _TRIGGER.finditer(text):
            triggers.append(m.start())
            while next_taken < len(taken) and taken[next_taken][1] <= m.start():
                next_taken += 1
            if next_taken == len(taken) or m.start() < taken[next_taken][0]:
                free.append(m.start())
        if not free:
            continue
        words = [w.span() for w in _WORD.finditer(text)]
        starts = np.array([start for start, _ in words])
        near, free = (np.unique(np.searchsorted(starts, x, side="right") - 1) for x in (triggers, free))
        # The words around a trigger, on until no further trigger is near.
        lasts = near[np.append(np.diff(near) > _REACH + 1, True)]
        end = 0
        for word, last in zip(free.tolist(), lasts[np.searchsorted(lasts, free)].tolist()):
            if word < end:
                continue
            low, end = max(0, word - _REACH), min(len(words), last + _REACH + 2)
            for first in range(low, end, _PIECE):
                stop = min(first + _PIECE, end)
                seen = words[max(low, first - _OVERLAP) : min(end, stop + _OVERLAP)]
                pieces.append(_features([text[a:b] for a, b in seen]))
                places.append((number, seen, words[first][0], words[stop - 1][1], taken))
    for first in range(0, len(pieces), 1_000):
        for states, (number, spans, low, high, taken) in zip(field.decode(pieces[first : first + 1_000]), places[first:]):
            found: list[list[int]] = []
            for state, (start, stop) in zip(states, spans):
                stop -= len(texts[number][start:stop]) - len(texts[number][start:stop].rstrip(_CLOSING))
                if state and state % 2:
                    found.append([(state - 1) // 2, start, stop])
                elif state and found:
                    found[-1][2] = stop
            out[number] += [
                (int(kind), start, stop) for kind, start, stop in found
                if low <= start < high and _plausible(kind, texts[number][start:stop]) and not any(a < stop and start < b for a, b in taken)]
    return [sorted(set(spans)) for spans in out]


def _plausible(kind: int, text: str) -> bool:
    """Whether a span that the field found can be of its kind at all."""
    if kind == KINDS.index("email"):
        return bool(re.search(r"[(\[]at[)\]]", text, re.I))
    if kind == KINDS.index("phone"):
        return 7 <= sum(map(str.isdigit, text)) <= 15 and not re.search(r"[^\W\d_]", text)
    return False


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{stop}" for kind, start, stop in sorted(spans))


def find_personal_data(column: pa.Array, field: ChainField) -> tuple[list[str], list[list[Span]], list[list[Span]]]:
    """The texts (null as empty) with their pattern spans and with all their spans, in order."""
    texts = [t or "" for t in column.to_pylist()]
    base = [pattern_spans(t) for t in texts]
    return texts, base, [sorted(b + more) for b, more in zip(base, field_spans(texts, base, field))]


def with_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the personal data of each text; every row is kept.

    Adds the number of spans of each kind (n_email, n_ip, n_card, n_phone), ``base_sha256``, the digest
    of the pattern spans, and ``spans``, all spans as kind:start:stop in characters. Null and
    empty texts have none.
    """
    field = fit_chain()

    def compute(column: pa.Array) -> list[pa.Array]:
        _, base, spans = find_personal_data(column, field)
        counts = np.array([np.bincount([k for k, _, _ in s], minlength=4) if s else [0] * 4 for s in spans]).reshape(-1, 4)
        return [*(pa.array(counts[:, k], pa.int64()) for k in range(4)),
                pa.array([sha256(_joined(b).encode()).hexdigest() for b in base], pa.string()),
                pa.array(list(map(_joined, spans)), pa.string())]

    schema = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return with_text_columns(documents, text, schema, compute)


def without_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each span in ``text`` replaced by its kind, as <email>; null texts stay null."""
    field = fit_chain()

    def compute(column: pa.Array) -> list[pa.Array]:
        out = []
        texts, _, found = find_personal_data(column, field)
        for given, text, spans in zip(column, texts, found):
            pieces, last = [], 0
            for start, stop, kind in sorted((start, stop, kind) for kind, start, stop in spans):
                if stop > last:
                    pieces += [text[last:start], f"<{KINDS[kind]}>"]
                    last = stop
            out.append("".join([*pieces, text[last:]]) if given.is_valid else None)
        return [pa.array(out, pa.string())]

    return with_text_columns(documents, "text", "text string", compute).select(documents.columns)
