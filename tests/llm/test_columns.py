"""Memory of tasks over Arrow batches."""

import subprocess
import sys
from pathlib import Path

# A process of its own, since what other tests leave in memory would blur the figure.
MEASURE = """
import re
import pyarrow as pa
from rosterkit.llm.columns import frees_memory

def held():
    with open("/proc/self/smaps_rollup") as figures:
        return int(re.search(r"Pss_Anon:\\s+(\\d+)", figures.read())[1]) >> 10

@frees_memory
def upper(batches):
    for texts in batches:
        yield pa.compute.utf8_upper(texts)

import pyarrow.compute
before = held()
for _ in upper(pa.array(["a" * 2000] * 10_000) for _ in range(3)):
    pass
del _
print(held() - before)
"""


def test_a_task_gives_memory_back_when_it_ends():
    done = subprocess.run([sys.executable, "-c", MEASURE], capture_output=True, text=True, check=True,
                          cwd=Path(__file__).parents[2])
    assert int(done.stdout) < 40
