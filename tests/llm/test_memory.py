import mmap
import sys

import pytest

import corpus_pipeline
from tablewright import workspace
from tablewright.llm.corpus import read_documents, read_labels
from tablewright.llm.toxicity.classifier import ToxicityModel

BLOCK_BYTES = 64 * 1024


@pytest.fixture
def held_share(spark):
    """Allocate and free JVM native memory blocks.

    Yields a function that returns the fraction of freed blocks still resident in RAM (Linux only).
    """
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    blocks = [allocate(BLOCK_BYTES) for _ in range(1000)]
    # Interleave live blocks with freed ones so the allocator cannot trim the heap automatically.
    live_blocks = blocks[19::20]
    freed_blocks = set(blocks) - set(live_blocks)
    for block in blocks:
        fill(block, 1, BLOCK_BYTES)
    for block in freed_blocks:
        free(block)

    def is_resident(pagemap, block):
        pagemap.seek((block + BLOCK_BYTES // 2) // mmap.PAGESIZE * 8)
        return int.from_bytes(pagemap.read(8), sys.byteorder) >> 63

    def get_resident_fraction():
        proc_dir = spark._jvm.java.io.File("/proc/self").getCanonicalPath()
        with open(f"{proc_dir}/pagemap", "rb", buffering=0) as pagemap:
            return sum(is_resident(pagemap, block) for block in freed_blocks) / len(
                freed_blocks
            )

    assert get_resident_fraction() > 0.9
    yield get_resident_fraction
    for block in live_blocks:
        free(block)


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_releases_freed_memory_to_os(spark, corpus_dir, held_share, name, apply):
    apply(spark, read_documents(spark, corpus_dir).where("doc_id < 2"), corpus_dir)
    assert held_share() < 0.5, name


def test_toxicity_training_releases_freed_memory_to_os(spark, corpus_dir, held_share):
    docs = read_documents(spark, corpus_dir).where("doc_id < 2")
    ToxicityModel.fit(docs, read_labels(spark, corpus_dir), window_words=2)
    assert held_share() < 0.5


def test_unsupported_jvm_trim_command_does_not_raise(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_TRIM_COMMAND", "noSuchCommand")
    staged_df = workspace.stage(spark.range(3))
    workspace.release_memory(spark)
    assert staged_df.count() == 3
