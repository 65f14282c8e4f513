"""Jobs that write: merge idempotence, split text folders, exports."""

from __future__ import annotations

import os
from tidewater.plans import sequence_reports as SR


def _write_manifests(folder):
    """Made-up manifest files, one of them long enough to be read in several splits."""
    header = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    line = '{0},3,"Made, Up {0}",{1},30,0,0,T{0},{0}.5,,S'
    for name, ids in (("a.csv", range(1, 2001)), ("b.csv", range(5001, 5004))):
        rows = [line.format(i, "male" if i % 2 else "female") for i in ids]
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join([header, *rows]) + "\n")


def test_sequence_files_are_counted(spark, tmp_path):
    folder = tmp_path / "sequences"
    (folder / "more").mkdir(parents=True)
    (folder / "one.txt").write_text("a\na\n\na\nb\n")
    (folder / "more" / "two.txt").write_text("a\nb\na\n")
    (folder / "blank.txt").write_text("\n\n")
    counts = SR.sequence_count_job(spark, str(folder), str(tmp_path / "counts"))
    assert {tuple(r) for r in counts.collect()} == {("one.txt", 2), ("more/two.txt", 3), ("blank.txt", 0)}
