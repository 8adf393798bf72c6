SELECT channel_name, date, cost, ihc, ihc_revenue FROM stored_report
