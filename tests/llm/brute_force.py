"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash


def component_minima(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node], node = parent[parent[node]], parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in parent}


def remove_repeated_runs(texts: dict, min_chars: int) -> dict:
    """Deduplicate runs of lines by matching each against a suffix trie of all runs that start earlier."""
    trie, results = {}, {}
    counts = Counter(
        line.strip(" \t\r")
        for text in texts.values()
        for line in (text or "").split("\n")
    )
    for doc_id, text in sorted(texts.items()):
        raw_lines = (text or "").split("\n")
        lines = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(raw_lines)
            if line.strip(" \t\r")
        ]
        drop_indices = set()
        for start in range(len(lines)):
            node, match_len = trie, 0
            for _, line in lines[start:]:
                match_len += line in node
                node = node.setdefault(line, {})
            if sum(
                len(line) for _, line in lines[start : start + match_len]
            ) >= min_chars or match_len == len(lines):
                drop_indices.update(range(start, start + match_len))
            if (
                match_len
                and counts[lines[start][1]] >= 3
                and any(map(str.isalnum, lines[start][1]))
            ):
                drop_indices.add(start)
        drop_line_nos = {lines[i][0] for i in drop_indices}
        for i in drop_indices & {i - 1 for i in drop_indices}:
            drop_line_nos.update(range(lines[i][0], lines[i + 1][0]))
        deduplicated = "\n".join(
            line
            for line_no, line in enumerate(raw_lines)
            if line_no not in drop_line_nos
        )
        results[doc_id] = None if text is None else deduplicated
    return results


def simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int):
    ids = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    for i, value in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ value) <= max_distance):
            yield ids[i], ids[j]


def embedding_groups(rows: list[tuple], threshold: float) -> list[tuple]:
    """Group (id, vector, label) rows by cosine similarity and return (id, degree, component ID, kept) tuples."""
    blocks = defaultdict(list)
    degrees = defaultdict(int)
    edges = []
    for vec_id, vector, label in rows:
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            blocks[label, len(values)].append((vec_id, values / np.linalg.norm(values)))
    for members in blocks.values():
        ids, unit_vectors = zip(*members)
        for i, j in np.argwhere(
            np.triu(np.array(unit_vectors) @ np.array(unit_vectors).T >= threshold, 1)
        ).tolist():
            edges.append((ids[i], ids[j]))
            degrees[ids[i]] += 1
            degrees[ids[j]] += 1
    components = component_minima([row[0] for row in rows], edges)
    return sorted(
        (vec_id, degrees[vec_id], root_id, root_id == vec_id)
        for vec_id, root_id in components.items()
    )


def substring_distance(pattern: str, text: str) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for text_char in text:
        previous, column = column, [0]
        for row, pattern_char in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_char != text_char),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def best_fit_decreasing(lengths, capacity: int) -> int:
    """Return the number of bins used by best-fit decreasing bin packing."""
    free_space = np.zeros(0, int)
    for length in sorted(lengths, reverse=True):
        candidate_bins = np.flatnonzero(free_space >= length)
        if len(candidate_bins):
            free_space[candidate_bins[free_space[candidate_bins].argmin()]] -= length
        else:
            free_space = np.append(free_space, capacity - length)
    return len(free_space)


def chat_digests(rows: list[tuple]) -> dict:
    """Aggregate (conv_id, turn, role, text) rows per chat: turn count, transcript hash, loss length and loss hash."""
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests[conv_id] = (len(turns), transcript_hash, len(loss_text), loss_hash)
    return digests
