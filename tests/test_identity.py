"""Tests for patient identity resolution. All people and document numbers are synthetic."""

import random
from contextlib import suppress
from datetime import date, timedelta
from itertools import combinations

import pyarrow.parquet as pq

from tests.comparing import to_normalized_rows, run_duckdb_query
from tests.made_up import write_extract
from wardlake.identity import similarity
from wardlake.identity.documents import identity_groups
from wardlake.identity.similarity import (
    propose_matches,
    propose_walk_in_matches,
    similar_ids,
)
from wardlake.identity.slips import are_close, letter_masks, offered_keys, sought_keys
from wardlake.sources.extracts import ExtractSource
from wardlake.sources.feeds import PATIENTS
from wardlake.specifications import load_specification

BASE_PATIENT = {
    "first_name": "Marit",
    "last_name": "Ødegård",
    "birthdate": date(1980, 3, 7),
    "birthplace": "Aton, North",
}


def test_shared_numbers_link_transitively_only_within_same_document_type(
    spark, tmp_path
):
    patients = [
        {"id": "c", "ssn": "1"},
        {"id": "b", "ssn": "1"},
        {"id": "b", "passport": "2", "batch_id": "b2"},
        {"id": "a", "passport": "2", "drivers": " "},
        {"id": "x", "passport": "1", "drivers": " "},
        {"id": " ", "passport": "1", "ssn": "1"},
    ]
    groups_df = identity_groups(spark, write_extract(tmp_path, patients=patients))
    assert to_normalized_rows(groups_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("x", "x", 1),
    ]


def test_matching_tolerates_at_most_one_typo(spark, tmp_path, at_any_size):
    matching_variants = {
        "same": {},
        "accents": {"first_name": " MÁRIT", "birthplace": "aton north"},
        "dropped": {"last_name": "Ødgård"},
        "added": {"first_name": "Maritt"},
        "replaced": {"birthplace": "Eton, North"},
        "moved": {"first_name": "Mairt"},
        "names swapped": {"first_name": "Ødegård", "last_name": "Marit"},
        "name shifted": {"middle_name": "Ødegård", "last_name": None},
        "digit": {"birthdate": date(1986, 3, 7)},
        "day and month": {"birthdate": date(1980, 7, 3)},
    }
    non_matching_variants = {
        "twin": {"first_name": "Sunniva"},
        "namesake": {"birthdate": date(1955, 11, 20)},
        "elsewhere": {"birthplace": "Beeton, South"},
        "undated": {"birthdate": None},
        "nameless": {"first_name": None, "last_name": "-"},
        "nameless too": {"first_name": "", "last_name": None},
    }
    patients = [
        {**BASE_PATIENT, **overrides, "id": name}
        for name, overrides in {
            "0": {},
            **matching_variants,
            **non_matching_variants,
        }.items()
    ]
    matches_df = propose_matches(spark, write_extract(tmp_path, patients=patients * 2))

    assert to_normalized_rows(matches_df.select("patient_id", "matched_id")) == [
        (name, "0") for name in sorted(matching_variants)
    ]
    exact_matches_df = matches_df.filter("similarity = 1").select("patient_id")
    assert to_normalized_rows(exact_matches_df) == [
        ("accents",),
        ("name shifted",),
        ("same",),
    ]


def test_matching_excludes_pairs_sharing_a_document_number(
    spark, tmp_path, at_any_size
):
    documents_by_id = {
        "a": {"ssn": "1"},
        "b": {"ssn": "1", "passport": "2"},
        "c": {"passport": "2"},
        "d": {"passport": "1"},
    }
    extract_dir = write_extract(
        tmp_path,
        patients=[
            {**BASE_PATIENT, **documents, "id": patient_id}
            for patient_id, documents in documents_by_id.items()
        ],
    )
    assert to_normalized_rows(
        propose_matches(spark, extract_dir).select("patient_id", "matched_id")
    ) == [("d", "a")]
    matches_df = propose_matches(spark, extract_dir, chained=True).select(
        "patient_id", "matched_id", "linked_through_others"
    )
    assert to_normalized_rows(matches_df) == [("c", "a", True), ("d", "a", False)]


def test_placeholder_id_is_not_matched_to_patients_sharing_its_document_numbers(
    spark, tmp_path
):
    rng = random.Random(5)
    people = [
        {**BASE_PATIENT, "last_name": rng.randbytes(6).hex(), "ssn": f"{number}"}
        for number in range(100, 400)
    ]
    patients = [
        {**person, "id": patient_id}
        for person in people
        for patient_id in (person["ssn"], "unknown")
    ]
    patients.append({**people[0], "id": "again", "ssn": None})
    matches_df = propose_matches(spark, write_extract(tmp_path, patients=patients))
    assert to_normalized_rows(matches_df.select("patient_id", "matched_id")) == [
        ("again", "100")
    ]


def test_signature_blocking_yields_same_components_as_all_pairs_comparison(
    spark, tmp_path, as_if_large
):
    rng = random.Random(3)
    names = {
        f"p{i:03}": "".join(rng.choices("abcde", k=rng.randrange(4, 7)))
        for i in range(150)
    }
    extract_dir = write_extract(
        tmp_path,
        patients=[
            {**BASE_PATIENT, "id": patient_id, "last_name": name}
            for patient_id, name in names.items()
        ],
    )

    def get_deletion_variants(name: str) -> set[str]:
        return {
            name[:position] + name[position + 1 :] for position in range(len(name) + 1)
        }

    def find_components(pairs) -> set[frozenset]:
        component_by_id = {patient_id: frozenset([patient_id]) for patient_id in names}
        for left_id, right_id in pairs:
            component_by_id |= dict.fromkeys(
                merged := component_by_id[left_id] | component_by_id[right_id], merged
            )
        return set(component_by_id.values())

    similar_pairs = {
        (high_id, low_id)
        for low_id, high_id in combinations(names, 2)
        if get_deletion_variants(names[low_id]) & get_deletion_variants(names[high_id])
    }
    actual_pairs = set(
        to_normalized_rows(
            similar_ids(ExtractSource(spark, extract_dir).read(PATIENTS)).select(
                "patient_id", "matched_id"
            )
        )
    )
    assert actual_pairs and actual_pairs <= similar_pairs
    assert find_components(actual_pairs) == find_components(similar_pairs)


def test_matching_without_document_numbers_has_high_precision_and_recall(
    spark, large_sample
):
    master_ids = {
        patient_id: master_id
        for patient_id, master_id, _ in to_normalized_rows(
            run_duckdb_query(load_specification("identity_groups"), large_sample)
        )
    }
    demographics_df = (
        ExtractSource(spark, large_sample)
        .read(PATIENTS)
        .drop("ssn", "drivers", "passport")
    )
    pairs = to_normalized_rows(
        similar_ids(demographics_df).select("patient_id", "matched_id")
    )

    true_positives = [
        (patient_id, matched_id)
        for patient_id, matched_id in pairs
        if master_ids[patient_id] == master_ids[matched_id]
    ]
    duplicate_ids = {
        patient_id
        for patient_id, master_id in master_ids.items()
        if patient_id != master_id
    }
    assert len(true_positives) >= 0.98 * len(pairs)
    assert len({patient_id for patient_id, _ in true_positives}) >= 0.95 * len(
        duplicate_ids
    )


def test_matching_returns_no_matches_for_empty_input(spark, no_rows):
    assert propose_matches(spark, no_rows).isEmpty()


def test_walk_in_matching_finds_duplicate_registrations(spark, sample):
    walk_in_ids = {
        patient_id
        for (patient_id,) in to_normalized_rows(
            spark.read.parquet(f"{sample}/walkin_patients.parquet").select("id")
        )
    }
    pairs = to_normalized_rows(
        propose_walk_in_matches(spark, sample).select("patient_id", "matched_id")
    )
    assert len(
        {patient_id for pair in pairs for patient_id in pair} & walk_in_ids
    ) >= 0.2 * len(walk_in_ids)


def write_extract_with_walk_ins(
    extract_dir, patients: list[dict], walk_ins: list[dict]
) -> str:
    walk_in_dir = write_extract(extract_dir / "desk", patients=walk_ins)
    pq.write_table(
        pq.read_table(f"{walk_in_dir}/raw_patients.parquet"),
        extract_dir / "walkin_patients.parquet",
    )
    return write_extract(extract_dir, patients=patients)


def test_walk_in_matching_tolerates_at_most_four_typos(
    spark, tmp_path, at_any_size, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_PROFILES", 2)
    matching_variants = {
        "name and place": {"last_name": "Ødegåård", "birthplace": "Eton, North"},
        "four in the name": {"first_name": "Amrti", "last_name": "Øedgråd"},
        "four in the place": {"birthplace": "Taonn, Nrt"},
        "four in the date": {"birthdate": date(1991, 7, 4)},
        "in every part": {
            "first_name": "Mart",
            "birthdate": date(1979, 4, 7),
            "birthplace": "Aton, Norht",
        },
        "names swapped": {"first_name": "Ødegård", "last_name": "Marit"},
    }
    non_matching_variants = {
        "five": {
            "first_name": "Karin",
            "birthdate": date(1970, 3, 6),
            "birthplace": "Atom, North",
        },
        "two digits": {"birthdate": date(1930, 3, 27)},
        "linked": {"first_name": "Maritza", "birthplace": "Baton, Norths", "ssn": "1"},
    }
    defaults = {"birthdate": date(1900, 1, 1), "birthplace": "Unknown"}
    names = {
        "x": ("Sunniva", "Bergholt"),
        "y": ("Suniva", "Bregholdt"),
        "z": ("Sunniva", "Lindqvist"),
    }
    walk_ins = [
        {**BASE_PATIENT, **overrides, "id": name}
        for name, overrides in {**matching_variants, **non_matching_variants}.items()
    ]
    walk_ins += [
        {**defaults, "id": patient_id, "first_name": name[0], "last_name": name[1]}
        for patient_id, name in names.items()
    ]

    extract_dir = write_extract_with_walk_ins(
        tmp_path, [{**BASE_PATIENT, "id": "0", "ssn": "1"}], walk_ins
    )
    pairs = to_normalized_rows(
        propose_walk_in_matches(spark, extract_dir).select("patient_id", "matched_id")
    )
    assert pairs == [*[(name, "0") for name in sorted(matching_variants)], ("y", "x")]


def test_walk_in_matching_returns_no_matches_for_empty_input(spark, tmp_path):
    assert propose_walk_in_matches(
        spark, write_extract_with_walk_ins(tmp_path, [], [])
    ).isEmpty()


def test_profiles_within_four_typos_share_a_blocking_key():
    rng = random.Random(7)

    def inject_typo(field: str | date) -> str | date:
        if isinstance(field, str):
            position = rng.randrange(len(field) + 1)
            letter = rng.choice("abcxyz")
            suffix = field[position:]
            return field[:position] + rng.choice(
                [
                    suffix[1:],
                    letter + suffix,
                    letter + suffix[1:],
                    suffix[:2][::-1] + suffix[2:],
                ]
            )
        step = rng.choice([-1, 1])
        changes = [
            {"month": field.month + step},
            {"year": field.year + step},
            {"year": field.year + 10 * step},
        ]
        with suppress(ValueError):
            return field.replace(
                **rng.choice([*changes, {"month": field.day, "day": field.month}])
            )
        return field + timedelta(step)

    for _ in range(3000):
        name, birthplace = (
            "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(25)))
            for _ in range(2)
        )
        fields = [name, date(1979, 1, 1) + timedelta(rng.randrange(800)), birthplace]
        original = "|".join(map(str, fields))
        for index in rng.choices(rng.sample(range(3), rng.randint(1, 3)), k=4):
            fields[index] = inject_typo(fields[index])
        earlier, later = sorted(
            [original, "|".join(map(str, fields))],
            key=lambda profile: profile.split("|")[1],
        )

        assert are_close(earlier, later) and are_close(later, earlier)
        assert set(offered_keys(earlier)) & set(sought_keys(later))
        assert (
            sum(
                (a & ~b).bit_count()
                for a, b in zip(letter_masks(earlier), letter_masks(later))
            )
            <= 4
        )


def test_date_distance_uses_calendar_arithmetic():
    for earlier, later in [
        ("1999-12-31", "2000-01-01"),
        ("1980-01-31", "1980-02-29"),
        ("9999-12-31", "+10000-01-01"),
    ]:
        assert are_close(f"ab|{earlier}|c", f"xy|{later}|z") and are_close(
            f"ab|{later}|c", f"xy|{earlier}|z"
        )
    assert not are_close("ab|1980-03-07|c", "xy|1980-03-09|z")
