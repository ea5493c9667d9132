"""fimforge: code-completion dataset building and evaluation as Spark jobs.

Subpackages:

* ``sources``   -- readers and writers for the tables the jobs consume and produce.
* ``functions`` -- ``Column -> Column`` building blocks (text, draws, prompts, tokens).
* ``operators`` -- ``DataFrame -> DataFrame`` transforms (mapping cleanup, FIM sampling,
  code mining, evaluation, training-data preparation).
* ``plans``     -- named jobs that read a table folder and chain the operators.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
