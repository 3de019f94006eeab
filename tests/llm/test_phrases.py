"""Collocations against a count of every phrase; all texts are made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tickerpulse.llm import phrases


def expected(texts, least, top):
    counts = Counter()
    for lang, text in texts:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts[lang, ()] += len(words)
            for size in range(1, 5):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    often = {p: n for p, n in counts.items() if n >= least and len(p[1]) > 1}
    out = {}
    for (lang, words), a in often.items():
        around = [n for (other, longer), n in often.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if not around or 100 * max(around) < 80 * a:
            cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return {(lang, rank, p.decode(), -a, l, r, counts[lang, ()], -score) for lang, found in out.items()
            for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)}


def test_a_task_needs_little_memory_for_its_chunks():
    everything = np.full(phrases.FILTER_BITS // 8, 255, np.uint8)
    draw = np.random.default_rng(5)
    words = draw.integers(1, 1 << 63, phrases.COUNT // 8).astype(np.uint64)
    text = " ".join(f"{n:05}" for n in draw.integers(0, 99_999, phrases.NAME // 6).tolist())
    for steps in (lambda: phrases.count_new(words, everything, None, True),
                  lambda: phrases.count_known(pa.array([text]), "en", everything)):
        tracemalloc.start()
        for _ in steps():
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 80 << 20
