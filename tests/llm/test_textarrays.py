from pathlib import Path

import numpy as np

from tillscope.llm.textarrays import tidy


def resident_mb() -> float:
    lines = Path("/proc/self/status").read_text().splitlines()
    return next(int(line.split()[1]) for line in lines if line.startswith("RssAnon")) / 1024


def test_a_finished_task_gives_its_memory_back():
    kept = []

    def work(batches):
        blocks = [np.ones(50_000, dtype=np.uint8) for _ in range(6_000)]
        kept.append(blocks[-1])  # one small block at the end keeps the allocator from shrinking
        yield from batches

    before = resident_mb()
    assert list(tidy(work)(iter([1, 2]))) == [1, 2]
    assert resident_mb() - before < 100  # 286 MB were in use
