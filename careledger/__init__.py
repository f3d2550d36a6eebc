"""careledger: a Spark warehouse for care-management billing readiness.

Document archive snapshots and CSV feeds are loaded with audited,
last-arrival-wins upserts, cleaned into typed staging tables without patient
names, birth dates or free text, and modelled into patient-month readiness,
enrollment funnel, billable activity, customer performance and data-quality
marts, with reports, KPIs and declared checks on top.

Layers:

* :mod:`careledger.functions` -- column functions (cleaning, strict parsing, keys, ratios);
* :mod:`careledger.sources` -- archive and feed loading, load audit, export, batch maintenance;
* :mod:`careledger.operators` -- staging models, current-record picks, marts, rules, reports;
* :mod:`careledger.plans` -- the composed warehouse, publishing, runnable jobs and the check suite;
* :mod:`careledger.llm` -- optional: preparing text corpora for language-model training.
"""
