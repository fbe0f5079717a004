"""Operators that prepare text corpora for language-model training.

Nothing outside this package imports it. Each module holds one operator with
its own interface; :mod:`logpulse.llm.queries` applies them to the standard
tables with production parameters.
"""
