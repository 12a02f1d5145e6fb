"""A plain-Python statement of the lexicon-and-rule scoring rules, written
independently of the Spark expressions, to check them against."""

from __future__ import annotations

import math
import unicodedata


def _alnum(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat[0] in ("L", "N")


def _strip(tok: str) -> str:
    i, j = 0, len(tok)
    while i < j and not _alnum(tok[i]):
        i += 1
    while j > i and not _alnum(tok[j - 1]):
        j -= 1
    return tok[i:j]


def tokens(text: str, lexicon: dict) -> list[str]:
    out = []
    for raw in text.split():
        t = raw if raw.lower() in lexicon else _strip(raw)
        if len(t) >= 2:
            out.append(t)
    return out


def _has_letter(s):
    return any(unicodedata.category(c).startswith("L") for c in s)


def _has_lower(s):
    return any(unicodedata.category(c) == "Ll" for c in s)


def valences(text: str, lexicon: dict, degree: dict, negators: dict, contrast: set):
    toks = tokens(text, lexicon)
    low = [t.lower() for t in toks]
    modifier_words = set(degree) | set(negators) | contrast
    base = [0.0 if t in modifier_words else lexicon.get(t, 0.0) for t in low]
    final = []
    text_lower = _has_lower(text)
    for i, v in enumerate(base):
        if v != 0:
            if _has_letter(toks[i]) and not _has_lower(toks[i]) and text_lower:
                v = v + 0.733 if v > 0 else v - 0.733
            for k, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
                if i - k < 0:
                    break
                w = low[i - k]
                if v == 0:
                    continue
                if w in degree:
                    sign = 1.0 if v > 0 else -1.0
                    v = v + degree[w] * sign * scale
                elif w in negators:
                    v = v * negators[w]
        final.append(v)
    first = next((i for i, t in enumerate(low) if t in contrast), None)
    if first is not None:
        final = [v * 0.5 if i < first else (v * 1.5 if i > first else v) for i, v in enumerate(final)]
    return toks, base, final


def punctuation(text: str) -> float:
    bangs = min(text.count("!"), 4) * 0.292
    q = text.count("?")
    qm = 0.96 if q > 3 else (q * 0.18 if q >= 2 else 0.0)
    return bangs + qm


def polarity(text: str, lexicon, degree, negators, contrast) -> dict:
    toks, _, final = valences(text, lexicon, degree, negators, contrast)
    if not toks:
        return {"compound": 0.0, "neg": 0.0, "neu": 0.0, "pos": 0.0}
    s0 = sum(final)
    p = punctuation(text) if s0 != 0 else 0.0
    s = s0 + p if s0 > 0 else (s0 - p if s0 < 0 else s0)
    compound = round(s / math.sqrt(s * s + 15), 4)
    pos = sum(v + 1 for v in final if v > 0)
    neg = sum(1 - v for v in final if v < 0)
    neu = float(sum(1 for v in final if v == 0))
    if pos > neg:
        pos += p
    elif neg > pos:
        neg += p
    total = pos + neg + neu
    return {"compound": compound, "neg": round(neg / total, 3), "neu": round(neu / total, 3), "pos": round(pos / total, 3)}
