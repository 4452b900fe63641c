-- uses: expression_rows
SELECT gene AS target__id, label AS tissue__label, organs AS tissue__organs,
       rna.level AS tissue__rna__level, rna.zscore AS tissue__rna__zscore,
       protein.level AS tissue__protein__level
FROM expression_rows
