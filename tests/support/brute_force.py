"""Brute-force reference implementations of the operators.

Events are `(seq, key, event_type, time)` tuples.
"""

from collections import Counter, defaultdict


def group_events_by_key(events) -> list[list[tuple]]:
    """Group events by key, ordering each group by time and then seq."""
    by_key = defaultdict(list)
    for event in sorted(events, key=lambda event: (event[3], event[0])):
        by_key[event[1]].append(event)
    return list(by_key.values())


def window_ends(time: int, size: int, slide: int) -> list[int]:
    """Return the end time of every sliding window that contains `time`."""
    return [
        start + size for start in range(time - size + 1, time + 1) if start % slide == 0
    ]


def window_counts(events, size: int, slide: int) -> Counter:
    """Count events per (window end, key)."""
    return Counter(
        (end, key)
        for _, key, _, time in events
        for end in window_ends(time, size, slide)
    )


def top_n(counts: Counter, n: int) -> list[tuple]:
    """Return (window end, rank, key, count) for the top `n` keys by count in each window."""
    by_window = defaultdict(list)
    for (end, key), count in counts.items():
        by_window[end].append((-count, key))
    return sorted(
        (end, rank, key, -count)
        for end, entries in by_window.items()
        for rank, (count, key) in enumerate(sorted(entries)[:n], 1)
    )


def find_consecutive_matches(events, pattern: str, within: int) -> list[tuple]:
    """Return the seqs of consecutive events matching `pattern` and spanning less than `within`."""
    candidates = (
        group[i : i + len(pattern)]
        for group in group_events_by_key(events)
        for i in range(len(group))
    )
    return sorted(
        tuple(event[0] for event in candidate)
        for candidate in candidates
        if [event[2] for event in candidate] == list(pattern)
        and candidate[-1][3] - candidate[0][3] < within
    )


def find_bursts(events, gap: int, min_events: int) -> list[tuple]:
    """Return (first seq, anchor time, event count) for each burst of at least `min_events`."""
    seqs_by_burst = defaultdict(list)
    for group in group_events_by_key(events):
        for seq, key, _, time in group:
            seqs_by_burst[
                key, min(other[3] for other in group if other[3] >= time - gap)
            ].append(seq)
    bursts = [
        (seqs[0], anchor, len(seqs)) for (_, anchor), seqs in seqs_by_burst.items()
    ]
    return sorted(burst for burst in bursts if burst[2] >= min_events)


def match_next_within(events, within: int) -> list[tuple]:
    """Pair the seq of each `a` with the seq of the next `b` less than `within` later, or None."""
    return sorted(
        (
            seq,
            next(
                (e[0] for e in group[i + 1 :] if e[2] == "b" and e[3] - time < within),
                None,
            ),
        )
        for group in group_events_by_key(events)
        for i, (seq, _, event_type, time) in enumerate(group)
        if event_type == "a"
    )


def match_previous_within(events, within: int) -> list[tuple]:
    """Pair the seq of each `b` with the time of the latest `a` less than `within` earlier."""
    return sorted(
        (seq, max(match_times))
        for group in group_events_by_key(events)
        for seq, _, event_type, time in group
        if event_type == "b"
        and (
            match_times := [
                e[3] for e in group if e[2] == "a" and 0 <= time - e[3] < within
            ]
        )
    )


def find_cooldown_periods(events, cooldown: int) -> list[tuple]:
    """Return (first seq, event count) for each cooldown period."""
    event_counts = Counter()
    for group in group_events_by_key(events):
        first_event = group[0]
        for event in group:
            if event[3] - first_event[3] >= cooldown:
                first_event = event
            event_counts[first_event[0]] += 1
    return sorted(event_counts.items())
