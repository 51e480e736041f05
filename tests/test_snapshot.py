"""CSV ingest, fingerprints, snapshot builds, audits, loads and refreshes, on files built here."""

from __future__ import annotations

import hashlib
import json
import os
import tempfile

import pytest

from kurikat.jobs import snapshot_jobs as J
from kurikat.plans import build as B
from kurikat.sources import snapshot as snap
from kurikat.sources.csv import read_material_csv, read_standard_csv

MAT_HEADER = "resource_title,description,subject,cyklus,keywords,standard,link,resource_type\n"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="kurikat-test-")


def write(path, text, bom=False):
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as fh:
        fh.write(text)
    return path


def materials_csv(workdir, name="m1.csv", bom=True):
    # Made up for the test: odd cells on purpose (doubled quotes, a quoted newline, a backslash,
    # padded NaN, missing-value tokens) behind a byte-order mark.
    body = (
        MAT_HEADER
        + '"Zlomky ""A""","line one\nline two",MAT,"[\'1\', \'2\']","a, b","[\'A\', \'B\']", NaN ,video\n'
        + 'C:\\path,NA,,3,,A, https://x.example/1 ,pdf\n'
        + 'Tretí,null,SJL,[],kw,[],,\n'
    )
    return write(os.path.join(workdir, name), body, bom=bom)


def standards_csv(workdir, name="s.csv"):
    # Made up for the test: one ID on scattered lines that disagree, and a non-numeric cycle.
    body = (
        "id,predmet,cyklus,typ,definicia,komponent,tematický celok,typ štandardu\n"
        "A, MAT ,2.0,t1,Prvá,k1,T,S\n"
        "A,SJL,1,,Druhá, k2 ,T,\n"
        "B,MAT,x,t2,Iná,,,\n"
        "C,MAT,1,t1,Navyše,k3,,\n"
    )
    return write(os.path.join(workdir, name), body)


def test_csv_dialect(spark, workdir):
    path = materials_csv(workdir)
    rows = {r.line: r for r in read_material_csv(spark, [path]).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].file == "m1.csv"
    assert rows[1].resource_title == 'Zlomky "A"'
    assert rows[1].description == "line one\nline two"
    assert rows[1].link == " NaN "
    assert rows[2].resource_title == "C:\\path"
    assert rows[2].description is None and rows[2].subject is None and rows[2].keywords is None
    assert rows[3].description is None and rows[3].link is None and rows[3].resource_type is None


def test_csv_missing_columns(spark, workdir):
    path = write(os.path.join(workdir, "bad.csv"), "resource_title,description,subject,keywords,standard\nx,y,z,k,s\n")
    with pytest.raises(ValueError, match=r"bad\.csv.*cyklus, link"):
        read_material_csv(spark, [path])


def test_standards_csv(spark, workdir):
    rows = {r.line: r for r in read_standard_csv(spark, [standards_csv(workdir)]).collect()}
    assert rows[1].tematicky_celok == "T" and rows[1].typ_standardu == "S" and rows[1].predmet == " MAT "
    plain = write(os.path.join(workdir, "s2.csv"), "id,predmet,cyklus,typ,definicia\nA,MAT,1,t,d\n")
    r = read_standard_csv(spark, [plain]).collect()[0]
    assert r.komponent is None and r.tematicky_celok is None and r.typ_standardu is None


def test_fingerprint(spark, workdir):
    a = write(os.path.join(workdir, "a.csv"), "x,y\n1,2\n")
    empty = write(os.path.join(workdir, "e.csv"), "")
    got = {r.path.rsplit("/", 1)[-1]: (r.size, r.sha256) for r in J.source_fingerprint(spark, [a, empty]).collect()}
    assert got["a.csv"] == (8, hashlib.sha256(b"x,y\n1,2\n").hexdigest())
    assert got["e.csv"] == (0, hashlib.sha256(b"").hexdigest())
    folder = {r.path.rsplit("/", 1)[-1]: (r.size, r.sha256) for r in J.source_fingerprint(spark, workdir).collect()}
    assert folder == got


def test_build_load_refresh(spark, workdir):
    mats, stds = [materials_csv(workdir)], [standards_csv(workdir)]
    root = os.path.join(workdir, "snapshots")
    first = {r.rebuilt for r in B.refresh_snapshot(spark, mats, stds, root).collect()}
    assert first == {True}
    current = snap.current_build(spark, root)
    doc = current["manifest"]
    assert doc["schema_version"] == 1
    assert doc["outputs"]["materials.parquet"]["rows"] == 3
    assert doc["outputs"]["standards.parquet"]["rows"] == 2
    assert doc["linked_standard_references"] == 3 and doc["unique_linked_standards"] == 2
    assert set(doc["sources"]) == {"m1.csv", "s.csv"}
    # A second run changes nothing.
    files_before = sorted(os.walk(root))
    again = B.refresh_snapshot(spark, mats, stds, root).collect()[0]
    assert again.rebuilt is False
    assert sorted(os.walk(root)) == files_before
    # Loading prefers the valid snapshot even when the CSVs are gone.
    loaded, standards = B.load_catalog(spark, root, [os.path.join(workdir, "gone.csv")], stds)
    assert loaded.count() == 3 and standards.count() == 2
    # Changed sources trigger a rebuild.
    write(mats[0], MAT_HEADER + "Nový,,MAT,1,,['A'],,\n")
    assert B.refresh_snapshot(spark, mats, stds, root).collect()[0].rebuilt is True
    assert snap.current_build(spark, root)["manifest"]["outputs"]["materials.parquet"]["rows"] == 1


def test_stopped_build_is_not_valid(spark, workdir):
    mats, stds = [materials_csv(workdir)], [standards_csv(workdir)]
    root = os.path.join(workdir, "snapshots")
    # A build stopped before its manifest: outputs only.
    materials, _ = B.csv_exports(spark, mats, stds)
    from kurikat.operators.prepare import prepare_materials

    build_dir = snap.new_build_dir(root)
    snap.write_table(prepare_materials(materials), f"{build_dir}/{snap.MATERIALS_OUTPUT}")
    assert snap.current_build(spark, root) is None
    with pytest.raises(RuntimeError, match="cannot load"):
        B.load_catalog(spark, root)
    loaded, _ = B.load_catalog(spark, root, mats, stds)
    assert loaded.count() == 3
    assert B.refresh_snapshot(spark, mats, stds, root).collect()[0].rebuilt is True
    assert snap.current_build(spark, root) is not None


def brute_audit(manifest, snapshot_dir, files):
    try:
        doc = json.loads(manifest)
    except ValueError:
        return False
    if not isinstance(doc, dict):
        return False
    v = doc.get("schema_version")
    if isinstance(v, bool) or not isinstance(v, (int, float)) or v != 1:
        return False
    outputs = doc.get("outputs")
    if not isinstance(outputs, dict):
        return False
    for name in ("materials.parquet", "standards.parquet"):
        entry = outputs.get(name)
        if not isinstance(entry, dict):
            return False
        size = entry.get("size")
        if isinstance(size, bool) or not isinstance(size, (int, float)):
            return False
        path = f"{snapshot_dir}/{name}"
        if path not in files or files[path] != size:
            return False
    return True


def test_snapshot_audit_tables(spark, tables):
    import pandas as pd

    manifests = pd.read_parquet(f"{tables}/snapshot_manifests.parquet")
    files = pd.read_parquet(f"{tables}/snapshot_files.parquet")
    sizes = dict(zip(files.path, files.size_bytes))
    expected = {r.build_id: brute_audit(r.manifest, r.snapshot_dir, sizes) for r in manifests.itertuples()}
    got = {r.build_id: r.valid for r in J.snapshot_audit(spark, tables).collect()}
    assert got == expected


def test_audit_damaged_manifests(spark):
    # Made up for the test: one valid manifest and damaged variants of it.
    good = {"schema_version": 1, "outputs": {"materials.parquet": {"size": 10}, "standards.parquet": {"size": 5}}}
    docs = {
        1: json.dumps(good),
        2: json.dumps(good)[:30],
        3: "",
        4: "[1, 2]",
        5: json.dumps({**good, "schema_version": 2}),
        6: json.dumps({**good, "outputs": {"materials.parquet": {"size": "10"}, "standards.parquet": {"size": 5}}}),
        7: json.dumps({"schema_version": 1}),
        8: json.dumps({**good, "outputs": {"materials.parquet": {"size": 10}}}),
        9: json.dumps({**good, "schema_version": 1.0}),
    }
    manifests = spark.createDataFrame([(k, f"/s/{k}", v) for k, v in docs.items()], "build_id long, snapshot_dir string, manifest string")
    files = spark.createDataFrame(
        [(f"/s/{k}/{n}", s) for k in docs for n, s in (("materials.parquet", 10), ("standards.parquet", 5))],
        "path string, size_bytes long",
    )
    got = {r.build_id: r.valid for r in snap.audit_manifests(manifests, files).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False, 8: False, 9: True}


def test_text_after_the_manifest_object_is_invalid(spark):
    # Made up for the test: a valid manifest, then the same one with other text behind it.
    valid = json.dumps({"schema_version": 1, "outputs": {o: {"size": 5} for o in snap.OUTPUTS}})
    texts = [valid, valid + " \n", valid + ' {"x":', valid + "}", valid + "]", valid + ', "k": 1', valid + ", {}"]
    manifests = spark.createDataFrame([(i, "/s", t) for i, t in enumerate(texts)], "build_id long, snapshot_dir string, manifest string")
    files = spark.createDataFrame([(f"/s/{o}", 5) for o in snap.OUTPUTS], "path string, size_bytes long")
    got = {r.build_id for r in snap.audit_manifests(manifests, files).filter("valid").collect()}
    assert got == {0, 1}


def test_fingerprint_of_a_file_over_two_gigabytes(spark, workdir):
    path, size = os.path.join(workdir, "large.csv"), (2 << 30) + 5
    with open(path, "wb") as file:
        file.truncate(size)  # takes no room on disk
    digest = hashlib.sha256()
    for _ in range(256):
        digest.update(bytes(8 << 20))
    digest.update(bytes(5))
    assert [(r.size, r.sha256) for r in J.source_fingerprint(spark, [path]).collect()] == [(size, digest.hexdigest())]


def test_sources_with_equal_names_stay_apart(spark, workdir):
    folders = [os.path.join(workdir, name) for name in "ab"]
    for folder in folders:
        os.makedirs(folder)
    materials, standards = [materials_csv(f) for f in folders], [standards_csv(workdir)]
    root = os.path.join(workdir, "snapshots")
    assert B.refresh_snapshot(spark, materials, standards, root).first().rebuilt
    assert not B.refresh_snapshot(spark, materials, standards, root).first().rebuilt
    with open(materials[0], "a") as file:
        file.write("Nové,,MAT,1,,A,,\n")
    assert B.refresh_snapshot(spark, materials, standards, root).first().rebuilt


def test_csv_with_many_columns(spark, workdir):
    extra = [f"extra_{i}" for i in range(700)]
    text = MAT_HEADER.rstrip("\n") + "," + ",".join(extra) + "\nx,,,,,,,video," + ",".join(extra) + "\n"
    row = read_material_csv(spark, [write(os.path.join(workdir, "wide.csv"), text)]).first()
    assert (row.resource_title, row.resource_type, row.extra_0, row.extra_699) == ("x", "video", "extra_0", "extra_699")
