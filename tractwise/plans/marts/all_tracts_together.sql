-- Every tract in one peer group.
-- uses: tract_figures
SELECT *, 'all' AS peer_group FROM tract_figures
