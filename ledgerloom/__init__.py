"""ledgerloom: Spark DataFrame operators for producing, labelling and auditing
synthetic UK bank-statement data at scale.

Modules:
    functions  column-expression helpers (text, JSON, values, draws, matching)
    sources    readers and writers (tables, CSV folders, statement files)
    operators  table-to-table operators (requests, responses, audits, labels, synthesis)
    plans      end-to-end jobs that compose operators and write tables
    streaming  Structured Streaming versions of the ledger and response jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
