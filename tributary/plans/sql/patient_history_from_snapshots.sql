WITH extracts AS (
  SELECT n, TIMESTAMPTZ '2023-02-01 00:00:00+00' + to_months(CAST(n AS INTEGER)) AS taken
  FROM range(24) AS r(n)
), held AS (
  SELECT e.n, p.*
  FROM extracts e JOIN dim_patients p ON p.__START_AT <= e.taken AND (p.__END_AT IS NULL OR e.taken < p.__END_AT)
), marked AS (
  SELECT *, CASE WHEN lag(n) OVER w IS DISTINCT FROM n - 1
                   OR lag(first_name) OVER w IS DISTINCT FROM first_name
                   OR lag(last_name) OVER w IS DISTINCT FROM last_name
                   OR lag(zip_code) OVER w IS DISTINCT FROM zip_code
                   OR lag(insurance_plan) OVER w IS DISTINCT FROM insurance_plan
                   OR lag(status) OVER w IS DISTINCT FROM status THEN 1 ELSE 0 END AS starts
  FROM held WINDOW w AS (PARTITION BY patient_id ORDER BY n)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY patient_id ORDER BY n) AS version FROM marked
), spans AS (
  SELECT patient_id, version, min(n) AS first_n, max(n) AS last_n FROM numbered GROUP BY ALL
)
SELECT s.patient_id, v.first_name, v.last_name, v.gender, v.zip_code, v.insurance_plan, v.status,
       a.taken AS __START_AT, b.taken AS __END_AT
FROM spans s
JOIN numbered v ON v.patient_id = s.patient_id AND v.n = s.last_n
JOIN extracts a ON a.n = s.first_n
LEFT JOIN extracts b ON b.n = s.last_n + 1
