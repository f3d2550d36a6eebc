"""DataFrame operators: staging models, current-record picks, monthly measures, marts, rules, checks and reports."""
