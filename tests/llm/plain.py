"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def windows(items: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def compute_mix_targets(
    sizes: Mapping, weights: Mapping, budget: float, max_repeats: float
) -> dict:
    """Allocate the budget by weight, cap sources that exceed `max_repeats`, and redistribute the remainder."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if shares[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
    return capped


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else ())


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicates(
    texts: Mapping[int, str | None], width: int, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) using all-pairs Jaccard similarity with a size filter."""
    shingle_sets = {
        doc_id: frozenset(map(hash, shingles(text, width)))
        for doc_id, text in texts.items()
    }
    ids_by_size = sorted(
        (doc_id for doc_id in shingle_sets if shingle_sets[doc_id]),
        key=lambda doc_id: len(shingle_sets[doc_id]),
    )
    edges = []
    for i, small_id in enumerate(ids_by_size):
        max_size = len(shingle_sets[small_id]) // threshold
        for large_id in ids_by_size[i + 1 :]:
            if len(shingle_sets[large_id]) > max_size:
                break
            overlap = len(shingle_sets[small_id] & shingle_sets[large_id])
            if overlap * threshold.denominator >= threshold.numerator * (
                len(shingle_sets[small_id]) + len(shingle_sets[large_id]) - overlap
            ):
                edges.append((small_id, large_id))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(shingle_sets, edges).items()
    )


def remove_repeated_spans(
    texts: Mapping[int, str | None], width: int
) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        tokens, removed_indices = words(texts[doc_id]), set()
        for start, window in enumerate(windows(tokens, width)):
            if window in seen:
                removed_indices.update(range(start, start + width))
            seen.add(window)
        retained_words[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed_indices
        ]
    return retained_words


def compute_quality_metrics(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(trigrams := windows(tokens, 3))
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def find_secrets_by_rules(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_chat_digests(turns: Iterable[tuple]) -> dict:
    """Map each conv_id to (n_turns, turns_sha256, loss_chars, loss_sha256)."""
    conversations = defaultdict(list)
    for conv_id, turn_index, role, text in turns:
        conversations[conv_id].append(
            (turn_index is None, turn_index or 0, role or "", text or "")
        )
    digests = {}
    for conv_id, rows in conversations.items():
        messages = [(role, text) for _, _, role, text in sorted(rows)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        digests[conv_id] = (
            len(messages),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    return digests


def find_nearest_neighbors(
    vectors: Mapping[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    ids = [
        vec_id
        for vec_id in vectors
        if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
    ]
    scores = (
        (np.array([vectors[vec_id] for vec_id in ids]) * vectors[query_id]).sum(axis=1)
        if ids
        else []
    )
    return sorted(
        zip(ids, map(float, scores)), key=lambda neighbor: (-neighbor[1], neighbor[0])
    )[:k]
