"""Reading physical plans."""

import re

from pyspark.sql import DataFrame


def get_final_plan(rows: DataFrame) -> str:
    """Run a query, and give the plan that it ended with as a tree, followed by each step's columns."""
    rows.collect()
    execution = rows._jdf.queryExecution()
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    tree = explain(execution, "simple").split("== Initial Plan ==")[0]
    used = set(
        re.findall(
            r"\((\d+)\)",
            (steps := explain(execution, "formatted")).split("== Initial Plan ==")[0],
        )
    )
    return "\n\n".join(
        [
            tree,
            *(
                step
                for step in steps.split("\n\n")
                if step.strip()[1:].split(")")[0] in used
            ),
        ]
    )


def get_shuffled_columns(plan: str) -> list[str]:
    """The name of each column of a ``final_plan``, once for every shuffle that carries it."""
    return re.findall(
        r"(\w+)#\d+", " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan))
    )
