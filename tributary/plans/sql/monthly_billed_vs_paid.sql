SELECT service_month, billed, paid FROM report_monthly_trend
