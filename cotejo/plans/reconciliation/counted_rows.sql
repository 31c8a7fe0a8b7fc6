-- Every row of both sides, with each side's count of its identity and the difference under its date and fund.
SELECT *, count(*) FILTER (side = 'left') OVER same_row AS left_count,
       count(*) FILTER (side = 'right') OVER same_row AS right_count,
       sum(if(side = 'left', 1, -1)) OVER (PARTITION BY fecha_corte, codigo_neg)::BIGINT AS key_difference,
       left_count = 0 AND key_difference < 0 AS missing_left,
       right_count = 0 AND key_difference > 0 AS missing_right
FROM both_sides
WINDOW same_row AS (PARTITION BY fecha_corte, codigo_neg, tipo_entidad, codigo_entidad, tipo_participa)
