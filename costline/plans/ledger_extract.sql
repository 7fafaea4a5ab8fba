-- Raw actuals lines dated 2020-01-01 to 2020-12-31 inclusive, filtered on the encoded CYYDDD date.
SELECT glukid, glco, gldoc, gldct, glmcu, globj, glsub, gldgj, glaa, glcrcd, gllt, glexa, glupmj, glupmt
FROM gl_lines
WHERE gldgj BETWEEN 120001 AND 120366 AND gldgj > 0 AND {{strip:gllt}} = 'AA'
