-- Nearest filled manager level per agent, number of filled levels, regional head.
SELECT agt_code,
  coalesce(manager_code_0, manager_code_1, manager_code_2, manager_code_3, manager_code_4, manager_code_5, manager_code_6, 'Open') AS unit_manager,
  CAST((manager_code_0 IS NOT NULL)::INT + (manager_code_1 IS NOT NULL)::INT + (manager_code_2 IS NOT NULL)::INT + (manager_code_3 IS NOT NULL)::INT
     + (manager_code_4 IS NOT NULL)::INT + (manager_code_5 IS NOT NULL)::INT + (manager_code_6 IS NOT NULL)::INT AS INTEGER) AS levels_filled,
  rh_code
FROM agt_dim
