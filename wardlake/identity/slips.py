"""Edit distance and edit-tolerant blocking keys for `name|birth date|birthplace` profiles.

An edit (or slip) is a character deletion, insertion, substitution or adjacent transposition, a day/month
swap, or a date that is off by one day, month, year or decade.

If a string is split into n + 1 segments, at least one is unchanged after n edits. So for any two profiles
within `MAX_EDITS`, the probe keys (`sought_keys`) of one overlap the index keys (`offered_keys`) of the other.
"""

import sys
from calendar import monthrange
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date
from os.path import commonprefix

from pyspark import cloudpickle

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDITS = 4

# Keys enumerate dates within this many edits. Beyond that, name and birthplace are similar enough to block on.
_MAX_ENUMERATED_DATE_EDITS = 2

# (year, month, day). Unlike `date`, this covers Spark's full year range.
_DateParts = tuple[int, int, int]


def are_close(one: str, other: str) -> bool:
    """Return whether the total edit distance across name, birth date and birthplace is at most `MAX_EDITS`."""
    (name, birthdate, place), (other_name, other_birthdate, other_place) = (
        _parse_profile(one),
        _parse_profile(other),
    )
    budget = MAX_EDITS - bounded_edit_distance(name, other_name, MAX_EDITS)
    if budget >= 0:
        budget -= bounded_edit_distance(place, other_place, budget)
    return budget >= 0 and not _dates_within_edits(
        birthdate, budget // 2
    ).keys().isdisjoint(_dates_within_edits(other_birthdate, budget - budget // 2))


def bounded_edit_distance(one: str, other: str, limit: int) -> int:
    """Return the Damerau-Levenshtein distance, or `limit` + 1 if it exceeds `limit`."""
    if abs(len(one) - len(other)) > limit:
        return limit + 1
    prefix_length = len(commonprefix([one, other]))
    one = one[prefix_length:]
    other = other[prefix_length:]
    if not one or not other:
        return len(one) + len(other)

    operations = [(1, 1, 1), (1, 0, 1), (0, 1, 1)]
    one_index = one.find(other[0])
    other_index = other.find(one[0])
    if one_index > 0 and other_index > 0:
        operations.append((one_index + 1, other_index + 1, one_index + other_index - 1))
    min_distance = limit + 1
    for one_offset, other_offset, cost in operations:
        if cost < min_distance:
            min_distance = cost + bounded_edit_distance(
                one[one_offset:], other[other_offset:], min_distance - cost - 1
            )
    return min_distance


def offered_keys(profile: str) -> list[str]:
    """Return the index keys by which close profiles with the same or a later birth date find this profile."""
    name, birthdate, place = _parse_profile(profile)
    date_variants = [
        (variant, edits)
        for variant, edits in _dates_within_edits(
            birthdate, _MAX_ENUMERATED_DATE_EDITS
        ).items()
        if variant >= birthdate
    ]
    return list(_generate_blocking_keys(name, date_variants, place, _segments))


def sought_keys(profile: str) -> list[str]:
    """Return the probe keys used to find close profiles with the same or an earlier birth date."""
    name, birthdate, place = _parse_profile(profile)
    return list(
        _generate_blocking_keys(
            name,
            [(birthdate, edits) for edits in range(_MAX_ENUMERATED_DATE_EDITS + 1)],
            place,
            _shifted_segments,
        )
    )


def letter_masks(profile: str) -> list[int]:
    """Return bitmasks for the name and birthplace, with one bit per letter occurrence.

    A single edit sets at most one bit and clears at most one bit.
    """
    name, _, place = _parse_profile(profile)
    return [
        sum(
            {
                1 << (ord(letter) + 26 * occurrence) % 63
                for letter, count in letter_counts.items()
                for occurrence in range(count)
            }
        )
        for letter_counts in (Counter(name), Counter(place))
    ]


def _parse_profile(profile: str) -> tuple[str, _DateParts, str]:
    name, birthdate, place = profile.split("|")
    return name, tuple(map(int, birthdate.rsplit("-", 2))), place


def _generate_blocking_keys(
    name: str,
    date_variants: list[tuple[_DateParts, int]],
    place: str,
    segmenter: Callable[[str, int], set[str]],
) -> Iterator[str]:
    """Yield keys for every split of the edit budget across fields. No key uses date or birthplace alone."""
    name_segments = [
        segmenter(name, MAX_EDITS - date_edits)
        for date_edits in range(_MAX_ENUMERATED_DATE_EDITS + 1)
    ]
    for variant, date_edits in date_variants:
        yield from (
            f"{date_edits}|{variant}|{segment}" for segment in name_segments[date_edits]
        )
    budget = MAX_EDITS - _MAX_ENUMERATED_DATE_EDITS - 1
    for name_edits in range(budget + 1):
        yield from (
            f"{name_edits}|{name_segment}|{place_segment}"
            for name_segment in segmenter(name, name_edits)
            for place_segment in segmenter(place, budget - name_edits)
        )


def _segments(text: str, slips: int) -> set[str]:
    return {
        f"{index}:{text[start:stop]}"
        for index, (start, stop) in enumerate(_segment_spans(len(text), slips))
    }


def _shifted_segments(text: str, slips: int) -> set[str]:
    """Return the substrings that could be an unchanged segment of a string within `slips` edits of `text`.

    At least one unchanged segment has no more edits on either side than it has segments on that side,
    which bounds its shift (Li, Deng, Wang and Feng: Pass-Join, VLDB 2012).
    """
    return {
        f"{index}:{text[start + shift : stop + shift]}"
        for length_diff in range(-slips, min(slips, len(text)) + 1)
        for index, (start, stop) in enumerate(
            _segment_spans(len(text) - length_diff, slips)
        )
        for shift in range(
            max(-index, length_diff - slips + index),
            min(index, length_diff + slips - index) + 1,
        )
    }


def _segment_spans(length: int, slips: int) -> list[tuple[int, int]]:
    """Return the spans of `slips` + 1 segments, with one-character gaps so no transposition affects two."""
    starts = [index * (length + 1) // (slips + 1) for index in range(slips + 2)]
    return [
        (start, max(start, next_start - 1))
        for start, next_start in zip(starts, starts[1:])
    ]


def _dates_within_edits(origin: _DateParts, slips: int) -> dict[_DateParts, int]:
    """Map each date within `slips` edits of `origin` to its minimum edit distance."""
    distances = {origin: 0}
    for distance in range(1, slips + 1):
        distances = {
            neighbor: distance
            for visited in distances
            for neighbor in _single_edit_dates(*visited)
        } | distances
    return distances


def _single_edit_dates(year: int, month: int, day: int) -> Iterator[_DateParts]:
    """Yield the dates that are one edit away.

    The last day of a month also represents the missing days up to 31, so every edit is reversible in one edit.
    """
    # The Gregorian calendar repeats every 400 years.
    equivalent_date = date(2000 + year % 400, month, day)
    for day_offset in (-1, 1):
        shifted = date.fromordinal(equivalent_date.toordinal() + day_offset)
        yield year + shifted.year - equivalent_date.year, shifted.month, shifted.day
    if day <= 12:
        yield year, day, month
    candidate_days = (
        range(day, 32) if day == monthrange(equivalent_date.year, month)[1] else [day]
    )
    for month_offset in (-120, -12, -1, 1, 12, 120):
        new_year, month_index = divmod(12 * year + month - 1 + month_offset, 12)
        last_day = monthrange(2000 + new_year % 400, month_index + 1)[1]
        yield from (
            (new_year, month_index + 1, min(new_day, last_day))
            for new_day in candidate_days
        )
