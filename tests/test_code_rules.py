"""The market-data side of the library stays in Spark's JVM-side engine and keeps lineage on shared storage."""

import pathlib
import re

import ticklake

PACKAGE = pathlib.Path(ticklake.__file__).parent
SOURCES = {p.relative_to(PACKAGE).as_posix(): p.read_text() for p in PACKAGE.rglob("*.py")
           if p.parent.name != "llm"}  # text operators may run Python on executors


def _hits(pattern: str) -> list[str]:
    return [name for name, text in SOURCES.items() if re.search(pattern, text)]


def test_no_python_udfs():
    assert _hits(r"\budf\(|pandas_udf|mapInPandas|applyInPandas|\.rdd\.map|\.rdd\.flatMap|mapPartitions") == []


def test_no_local_checkpoints():
    assert _hits(r"localCheckpoint") == []


def test_rdd_use_is_only_the_split_count():
    uses = [m for text in SOURCES.values() for m in re.findall(r"\.rdd\.\w+", text)]
    assert set(uses) <= {".rdd.getNumPartitions"}


def test_temporary_folders_only_for_local_sessions():
    assert _hits(r"tempfile\.") == ["session.py"]
    assert 'if not sc.master.startswith("local")' in SOURCES["session.py"]
