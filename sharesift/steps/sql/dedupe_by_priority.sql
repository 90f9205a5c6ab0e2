-- uses: index_universe
FROM index_universe
