-- The empty cells of the matrix.
SELECT codigo_neg, fecha,
       if(fecha BETWEEN fecha_minima AND fecha_maxima, 'inside', if(fecha < fecha_minima, 'before', 'after'))
           AS placement
FROM matrix_cells
WHERE NOT present
