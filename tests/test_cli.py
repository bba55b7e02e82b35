import glob
import os
import subprocess
import sys

import pandas as pd


def test_word_count_command(scratch, data_dir):
    table = pd.read_parquet(os.path.join(data_dir, "sf0.001", "text_lines.parquet"))
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    for name, part in table.sort_values(["file_name", "byte_offset"]).groupby("file_name"):
        with open(os.path.join(src, name), "wb") as fh:
            for line in part["line"]:
                fh.write(line.encode("utf-8") + b"\n")
    out = os.path.join(scratch, "out")
    cmd = [sys.executable, "-m", "tallyframe", "word-count", "--input", src, "--output", out, "--master", "local[2]"]
    env = {**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    done = subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    counts = {}
    for f in glob.glob(os.path.join(out, "part-*")):
        for ln in open(f, encoding="utf-8").read().split("\n"):
            if ln:
                word, n = ln.rsplit("\t", 1)
                counts[word] = int(n)
    words = [w for line in table["line"] for w in line.split(" ") if w]
    assert sum(counts.values()) == len(words)
    assert counts == pd.Series(words).value_counts().to_dict()
    again = subprocess.run(cmd, env=env, capture_output=True, timeout=600)
    assert again.returncode != 0  # the word count refuses an existing output folder
