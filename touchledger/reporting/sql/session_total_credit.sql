SELECT session_id, cost, journeys, ihc, ihc_revenue FROM equal_ledger
