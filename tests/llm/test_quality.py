import re
import sys
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))

from clickwise.llm import quality
from clickwise.llm.weak_labels import fit_votes


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_verdicts_agree_with_quality_labels(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    judged, measures, _, kept = quality.judge(spark.read.parquet(f"{root}/documents.parquet"), keep_text=False)
    judged = judged.where(~quality.base_failed(F.col(measures)))
    rows = judged.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").select(kept, "quality").collect()
    assert sum(r[0] == (r[1] == 1) for r in rows) >= 0.95 * len(rows)


def test_reliable_rules_outweigh_unreliable_ones():
    # Rules 0 and 1 agree on 10% of rows; rule 2 objects to a fifth of all rows at random.
    patterns = [((1, 1, 1), 720), ((1, 1, -1), 180), ((-1, -1, 1), 80), ((-1, -1, -1), 20)]
    model = fit_votes(patterns, 3)
    assert model.log_odds((-1, -1, 1)) < 0 < model.log_odds((1, 1, 1))
    assert model.weights[0][-1] < model.weights[2][-1] < 0
    assert fit_votes([], 3).log_odds((0, 0, 0)) > 0
