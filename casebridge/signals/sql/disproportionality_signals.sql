-- The disproportionality measures of each pair with three or more persons.
SELECT drug_concept_id, event_concept_id, a, b, c, d,
       if(c > 0, (a / (a + b)) / (c / (c + d)), NULL) AS prr,
       if(b * c * d > 0, a * d / (b * c), NULL) AS ror,
       ror / spread AS ror_low,
       ror * spread AS ror_high,
       n * greatest(0, abs(a * d - b * c) - n / 2) ^ 2
           / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0) AS chi_square,
       log2((a + 0.5) / ((a + b) * (a + c) / n + 0.5)) AS ic,
       coalesce(ror_low > 1, false) AS is_signal
FROM (
    SELECT *, a + b + c + d AS n,
           if(b * c * d > 0, exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)), NULL) AS spread
    FROM pair_counts
    WHERE a >= 3
)
