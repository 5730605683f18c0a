"""The jobs over whole tables: their columns, and their values against plain versions."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest
import xxhash

from parley.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE_FORMS = (
    ("assign", re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 12),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    ("hex", re.compile(r"([0-9a-f]+)"), 16),
)


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in jobs.read(spark, small_dir, "documents").collect()}


def test_exact_copies_name_the_longest_original(spark, small_dir, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups["".join(WORD.findall(text))].append(i)
    rows = jobs.find_exact_copies(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        key = "".join(WORD.findall(texts[r.doc_id]))
        keep = min(groups[key], key=lambda i: (-len(texts[i]), i))
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(groups[key]), keep == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(key.encode()).hexdigest()


def test_fingerprints_are_the_majority_of_shingle_bits(spark, small_dir, texts):
    rows = jobs.find_near_copies(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint == f"{bits:016x}" and r.component_id <= r.doc_id


def test_secret_digests_list_the_base_spans(spark, small_dir, texts):
    rows = jobs.scan_secrets(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = []
        for order, (kind, form, least) in enumerate(BASE_FORMS):
            found = [m for m in form.finditer(texts[r.doc_id]) if len(m[1]) >= least]
            assert r[f"n_{kind}"] == len(found)
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in found]
        written = ",".join(s for *_, s in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(written.split(",")) - {""} <= set(r.spans.split(","))


def test_quality_scores_hold_out_a_third_of_the_ids(spark, small_dir, texts):
    rows = jobs.score_quality(spark, small_dir).collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_mixed_sources_agree_on_reruns(spark, small_dir, texts):
    first, again = (jobs.mix_sources(spark, small_dir).orderBy("doc_id").collect() for _ in range(2))
    assert first == again and len(first) == len(texts)
    assert all(r["size"] == len(WORD.findall(texts[r.doc_id])) and r.taken <= 2 * r["size"] for r in first)
    assert sum({r.source: r.target for r in first}.values()) == pytest.approx(1.5 * sum(r["size"] for r in first))
