"""Tests for listing, searching and exporting uploaded metadata. Malformed files are synthetic."""

import json

import pytest

from riglake.metadata import export, listing, profile, search
from riglake.sources.uploads import UploadFolders, Uploads
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_tuples,
    utc,
    write_files,
)


def make_uploads(spark, **documents):
    rows = [
        (f"session_{name}", "metadata.json", utc(2025, 1, 1), text)
        for name, text in documents.items()
    ]
    return Uploads(make_input_df(spark, "raw_session_files", rows))


def test_list_folders_reports_file_errors_as_rows(spark, tmp_path):
    files = {
        "session_1/metadata.json": '{"session_id": "session_9", "gain": NaN}',
        "session_2/metadata.json": '{"cut',
        "session_3/metadata.json": "[1]",
        "session_4/metadata.json": b"\xff",
        "Session_6/metadata.json": "{}",
    }
    (tmp_path / "session_5").mkdir()
    assert collect_tuples(
        listing.list_folders(UploadFolders(spark, write_files(tmp_path, files))).drop(
            "sort_key"
        )
    ) == [
        ("session_1", True, '{"session_id": "session_9", "gain": null}', None, 1),
        ("session_2", False, None, "invalid_json", 5),
        ("session_3", False, None, None, 4),
        ("session_4", False, None, "unreadable", 3),
        ("session_5", False, None, "missing", 2),
    ]


def test_list_folders_is_empty_for_missing_upload_root(spark, tmp_path):
    assert listing.list_folders(
        UploadFolders(spark, str(tmp_path / "missing"))
    ).isEmpty()


def test_lookup_reports_read_status_per_document(spark):
    uploads = make_uploads(spark, a='{"k": 1, "k": 2, "K": 3}', b="null", c=None)
    result_df = listing.lookup_metadata(
        uploads, ["a", "session_b", "c", "x' OR 'a'='a"]
    )
    assert collect_tuples(
        result_df, "requested_id", "status", "key_count", "metadata_json"
    ) == [
        ("a", "ok", 2, '{"K":3,"k":2}'),
        ("c", "unreadable", None, None),
        ("session_b", "not_object", None, None),
        ("x' OR 'a'='a", "missing", None, None),
    ]


def test_search_matches_literals_in_full_text_ignoring_json_formatting(spark):
    uploads = make_uploads(
        spark,
        a='{\n  "failed" : true,\n  "notes": "'
        + "x" * 300_000
        + ' C\\u00c2BLE \\ud83d\\udc4d"\n}',
        b='{"notes": "cable 50%", "gain": NaN, "limits": [Infinity]}',
    )
    terms = [" câble 👍", '"FAILED":true', "50%", "c_ble", ".*", '"gain":null', ""]
    assert collect_tuples(search.search_folders(uploads, terms)) == [
        *[(1, "session_a"), (2, "session_a"), (3, "session_b"), (6, "session_b")],
        *[(7, "session_a"), (7, "session_b")],
    ]
    assert collect_tuples(
        search.quick_search(uploads, "BLE", limit=1), "session_dir"
    ) == [("session_b",)]
    assert search.quick_search(uploads, "  ").isEmpty()
    entries_df = search.search_entries(
        uploads, ['gain ""', "[null]", " "], session_id="b"
    )
    blank_term_matches = [(3, "gain"), (3, "limits"), (3, "notes")]
    assert collect_tuples(entries_df, "search_no", "meta_key") == [
        (1, "gain"),
        (2, "limits"),
        *blank_term_matches,
    ]


def reference_leaves(value, path=""):
    if value and isinstance(value, dict | list):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from reference_leaves(
                child, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
            )
    else:
        json_types = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }
        json_type = json_types.get(type(value), "number")
        text = (
            value
            if json_type == "string"
            else json.dumps(value) if json_type == "boolean" else None
        )
        yield path, path.count("/"), json_type, text, (
            float(value) if json_type == "number" else None
        )


def test_profile_leaves_matches_recursive_reference_on_deeply_nested_json(spark):
    nested = "bottom"
    for level in range(150):
        nested = {"down": nested, "level": level} if level % 2 else [[], nested]
    document = {
        "": {"": 0},
        "a/b": {"~1": [True, None, 1e-7, "12"]},
        "none": {},
        "text": "[{",
        "deep": nested,
    }
    leaves_df = profile.profile_leaves(
        listing.get_session_documents(
            make_uploads(spark, a=json.dumps(document), empty="{}")
        )
    )
    assert_same_rows(
        collect_tuples(leaves_df.drop("session_dir", "is_iso_date")),
        reference_leaves(document),
    )


def test_previews_truncate_by_code_point(spark):
    document = {"fits": "👍" * 80, "cut": "👍" * 81, "nan": float("nan"), "word": "NaN"}
    values_df = profile.profile_values(
        listing.get_session_documents(make_uploads(spark, a=json.dumps(document)))
    )
    assert collect_tuples(values_df, "meta_key", "kind", "value_size", "preview") == [
        ("cut", "string", 81, "👍" * 80 + "..."),
        ("fits", "string", 80, "👍" * 80),
        ("nan", "null", None, "—"),
        ("word", "string", 3, "NaN"),
    ]


@pytest.mark.parametrize("keys", [["fps", 'odd."key"', "none", "absent", "text"], []])
def test_export_writes_json_lines_and_preserves_values(spark, tmp_path, keys):
    document = {
        "fps": 30.0,
        'odd."key"': {"x": [1, "é👍"]},
        "none": None,
        "text": "true",
        "other": 1,
    }
    documents = listing.get_session_documents(
        make_uploads(spark, a=json.dumps(document))
    )
    export.write_selections(
        export.select_keys(documents, keys), str(tmp_path / "export")
    )

    (record,) = [
        json.loads(line)
        for file in tmp_path.glob("export/part-*")
        for line in file.read_text().splitlines()
    ]
    assert repr(record["selected_json"]) == repr(
        {key: value for key, value in document.items() if key in keys}
    )
    assert (record["session_dir"], record["kept_keys"]) == (
        "session_a",
        ",".join(sorted(record["selected_json"])),
    )


def test_search_terms_spanning_entries_match_source_key_order(spark):
    documents = {
        "a": {
            "video": {"width": 1920, "height": 1080, "fps": 30.0},
            "notes": 'é / "a  b"\n',
            "gain": 1e-05,
        },
        "b": {"notes": "x", "video": {"height": 1080, "width": 1920}},
    }
    uploads = make_uploads(
        spark,
        **{
            name: json.dumps(doc, indent=2).replace("/", "\\/")
            for name, doc in documents.items()
        },
    )
    minified = {
        name: json.dumps(doc, ensure_ascii=False, separators=(",", ":"))
        for name, doc in documents.items()
    }
    terms = [
        '"width":1920,"height":1080',
        '"height":1080,"width":1920',
        '30.0},"notes"',
        *minified.values(),
    ]
    expected = [
        (i, f"session_{name}")
        for i, term in enumerate(terms, 1)
        for name in minified
        if term in minified[name]
    ]
    assert collect_tuples(search.search_folders(uploads, terms)) == expected and len(
        expected
    ) == len(terms)
    assert collect_tuples(search.quick_search(uploads, terms[0]), "session_dir") == [
        ("session_a",)
    ]
    assert collect_tuples(search.search_entries(uploads, terms)) == [
        (1, "session_a", "video"),
        (2, "session_b", "video"),
    ]
