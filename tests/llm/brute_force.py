"""Pure-Python reference implementations of the corpus jobs, independent of the library under test."""

import base64
import hashlib
import math
import re
import string
from collections import Counter, defaultdict

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_spans(text):
    """Return the type, start and end of each PII span, sorted by start and then by rule order."""
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_substrings(documents, length):
    """Yield each document's ID, byte size, removed byte and span counts, and the digest of the remaining bytes."""
    seen = set()
    for doc_id, text in sorted(documents):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(content[start : start + length])
        remaining = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        yield doc_id, len(content), sum(removal_mask), len(
            re.findall(b"\1+", removal_mask)
        ), sha256(remaining)


def near_duplicates(documents, shingle_size=5, threshold_percent=80):
    """Yield each document's ID, shingle count, component ID and degree, comparing all pairs that share a shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in documents:
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    neighbors = {}
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other_id
            for shingle in shingles
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        neighbors[doc_id] = {
            other_id
            for other_id, overlap in overlaps.items()
            if 100 * overlap
            >= threshold_percent
            * (len(shingles) + len(shingle_sets[other_id]) - overlap)
        }
    for doc_id, shingles in shingle_sets.items():
        visited, frontier = set(), {doc_id}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        yield doc_id, len(shingles), min(visited), len(neighbors[doc_id])


def tokenize_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )
    )


def measure_contamination(documents, items, window=10):
    """Yield each document's ID, word count, contaminated word count and sorted matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for i in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[i : i + window]].add(str(item_id))
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in documents:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                if words[i : i + size] in ngram_index:
                    matched_positions.update(range(i, i + size))
                    matched_item_ids |= ngram_index[words[i : i + size]]
        yield doc_id, len(words), len(matched_positions), sorted(matched_item_ids)


def build_archive_records(pages):
    """Yield each page's ID, payload size, payload digest, WARC record type and referenced page ID."""
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    max_id_by_payload = {payload: page_id for page_id, payload in sorted(payloads)}
    for page_id, payload in payloads:
        type_and_ref = (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def nearest_vectors(vectors, queries, k, scale=1024, exclude_self=True):
    """Yield the query ID, rank, neighbor ID and score of each query's top ``k`` by exhaustive inner product search."""

    def quantize_valid_vectors(rows):
        non_null = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]
        return [
            (vec_id, [math.floor(scale * x) for x in vector])
            for vec_id, vector in non_null
            if all(map(math.isfinite, vector))
        ]

    candidates = quantize_valid_vectors(vectors)
    for query_id, query in quantize_valid_vectors(queries):
        eligible = [
            (vec_id, vector)
            for vec_id, vector in candidates
            if vec_id != query_id or not exclude_self
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def spelling_variants(words, min_length=7, min_count=2, min_ratio=10):
    """Yield each word with its correction, root, count, neighbor count and correction's count, comparing all pairs."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word or "") >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= min_ratio * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )


def find_min_cost_repair(rows, faults, costs):
    """Return the optimal repair's cost, edit script and messages, tracking the best candidate per role sequence."""
    rerole_cost, delete_cost, insert_cost, truncated_cost = costs

    def select_best_by_roles(candidates):
        best = {}
        for candidate in sorted(candidates, key=lambda candidate: candidate[:2]):
            role_sequence = "".join((role or "?")[0] for role, _ in candidate[2])
            if re.fullmatch("s?(ua)*u?", role_sequence):
                best.setdefault(role_sequence, candidate)
        return best

    def expand_with_insertions(candidates):
        for _ in range(3):
            expanded = [
                (cost + insert_cost, script + "I", [*messages, (role, "")])
                for cost, script, messages in candidates
                for role in ("user", "assistant")
            ]
            candidates = list(select_best_by_roles(candidates + expanded).values())
        return candidates

    candidates = expand_with_insertions([(0, "", [])])
    for (role, text), fault in zip(rows, faults):
        edits = [(delete_cost, "D", [])]
        if fault not in ("blank", "duplicate"):
            penalty = truncated_cost if fault else 0
            edits += [(penalty, "K", [(role, text)])]
            edits += [
                (penalty + rerole_cost, "R", [(new_role, text)])
                for new_role in ("user", "assistant")
            ]
        candidates = expand_with_insertions(
            [
                (cost + edit_cost, script + edit, messages + emitted)
                for cost, script, messages in candidates
                for edit_cost, edit, emitted in edits
            ]
        )
    return min(
        candidate
        for role_sequence, candidate in select_best_by_roles(candidates).items()
        if re.fullmatch("(s?(ua)+)?", role_sequence)
    )


def conversation_repairs(turns, costs=(1, 2, 5, 5)):
    """Yield each conversation's ID, gap count, three fault counts, invalid transition count, cost, edit script and digest."""
    turns_by_conv_id = defaultdict(list)
    for conv_id, *row in turns:
        turns_by_conv_id[conv_id].append(row)
    for conv_id, conv_turns in turns_by_conv_id.items():
        conv_turns.sort(key=lambda row: [(value is not None, value) for value in row])
        turn_numbers, rows, faults = (
            {row[0] for row in conv_turns} - {None},
            [tuple(row[1:]) for row in conv_turns],
            [],
        )
        for i, (_, text) in enumerate(rows):
            last_char = re.sub(r"[\x20\x09-\x0D]", "", text or "")[-1:]
            fault_checks = {
                "blank": not last_char,
                "duplicate": rows[i] in rows[:i],
                "truncated": last_char not in ".!?",
            }
            faults.append(
                next((name for name, applies in fault_checks.items() if applies), None)
            )
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        role_sequence = [(role or "?")[0] for role, _ in rows]
        invalid_transitions = sum(
            a + b not in ("su", "ua", "au")
            for a, b in zip(role_sequence, role_sequence[1:])
        )
        cost, edit_script, messages = find_min_cost_repair(rows, faults, costs)
        digest = sha256("\n".join(f"{role}:{text}" for role, text in messages))
        yield conv_id, gaps, *map(
            faults.count, ("blank", "duplicate", "truncated")
        ), invalid_transitions, cost, edit_script, digest
